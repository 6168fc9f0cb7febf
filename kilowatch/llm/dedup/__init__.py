"""Deduplication of embeddings, documents and passages."""
