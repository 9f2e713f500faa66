"""Basket rules, recommendations, visit routes and sales reports for van sales, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value, so executors need only NumPy and
# PyArrow and not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
