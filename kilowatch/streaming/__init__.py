"""Structured Streaming jobs.

Each `start_...` function takes a streaming DataFrame, an output directory and a checkpoint
directory, and returns the running query. With an `interval`, the query runs until stopped; without
one, it processes the available data and terminates. A restarted query resumes from its checkpoint.
"""
