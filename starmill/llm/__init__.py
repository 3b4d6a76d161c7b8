"""Prepare text corpora for language model training: extraction, filtering, deduplication and packing.

Nothing else in starmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
