"""Supervised and weakly supervised text quality filtering."""
