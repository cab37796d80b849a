"""Retail price tracking on Spark: load product feeds, raise alerts and analyse price history."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
