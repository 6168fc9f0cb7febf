"""Predefined queries, each running one job over the full tables in a data directory.

A query takes `(spark, data_dir)` and returns a DataFrame. The data directory is treated as
read-only; job output is written to a new directory under the session's checkpoint directory.
"""
