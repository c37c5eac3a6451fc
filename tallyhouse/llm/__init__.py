"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and archiving.

Nothing else in the library imports this package. See the README in this directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
