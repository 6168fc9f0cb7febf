"""Batch jobs and analyses. Each takes input DataFrames and paths for any output it writes."""
