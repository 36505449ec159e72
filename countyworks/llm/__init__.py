"""Prepare a text corpus for training language models: filter, deduplicate, score, format and pack it.

Nothing else in the library depends on this package. ``jobs`` applies each operator to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
