"""Shared query plan utilities: data layout, skew-safe joins, ordering and checkpointing."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
