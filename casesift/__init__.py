"""Feature screening and binary classification of labelled case tables, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that executors can run its code without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
