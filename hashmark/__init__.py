"""Football analytics on Spark: from raw plays to team features, points models and spreads."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy helpers that run on executors are serialized with their
# tasks, and this package does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
