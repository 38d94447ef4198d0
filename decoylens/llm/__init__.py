"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
