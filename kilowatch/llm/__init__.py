"""Prepare a text corpus for language model training: extract, filter, deduplicate and pack."""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
