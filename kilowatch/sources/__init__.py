"""Readers for the archive, the message topic, logger CSV files and prediction files."""
