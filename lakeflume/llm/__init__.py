"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. ``queries`` applies each operator to a dataset.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
