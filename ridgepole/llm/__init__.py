"""Text preprocessing for language-model training: extraction, filtering, deduplication, formatting and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
