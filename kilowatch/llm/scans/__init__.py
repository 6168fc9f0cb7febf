"""Licence and secret scanning using only built-in SQL functions."""
