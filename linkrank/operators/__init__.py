"""Link analysis operators, implemented as DataFrame transformations.

They share three schemas. *Lines* have a string column ``line``. *Edges* have the non-null string
columns ``src`` and ``dst``, with one row per link occurrence. *Ranks* have ``id`` and ``rank``.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
