"""Corpus preprocessing for language-model training: deduplicate, filter, scan, mix and shard.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and ignore any columns
they do not reference. Multi-pass operators materialize their intermediate tables eagerly.
"""

import sys

from pyspark import cloudpickle

# Pickle batch functions by value so executors do not need this package installed. They must import
# helpers by name: referencing a module would serialize the whole module along with its imports.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
