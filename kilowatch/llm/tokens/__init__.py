"""Text tokenisation and construction of training sequences from token ids."""
