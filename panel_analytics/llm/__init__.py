"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
binds them to the stored tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the task, so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
