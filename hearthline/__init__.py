"""Housing affordability analytics on Spark: ingest raw downloads, build a region-by-year panel and analyse it."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy kernels are serialized with their tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
