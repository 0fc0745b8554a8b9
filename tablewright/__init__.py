"""Prepare, profile and classify large tables with PySpark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python functions by value so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
