"""Analytics for a school polling app, as Spark jobs over its raw Parquet exports."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
