"""Prepare text corpora for language model training: filter, deduplicate, score, tokenize, pack.

Nothing else in flatlens depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need flatlens installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
