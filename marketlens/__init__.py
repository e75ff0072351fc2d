"""Daily stock screening on Spark: price ingestion, indicators, signals and valuation reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run on Python workers by value, so executors don't need the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
