"""Operators that turn a text corpus into training data for language models.

The operators work on DataFrames; ``jobs`` applies each to the tables in a data directory. Nothing else in the library
depends on this package. See its README for the operators and their query plans.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
