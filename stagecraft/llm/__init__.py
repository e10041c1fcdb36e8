"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames. Those that work inside Arrow
batches live in modules of this package, whose functions travel to the
executors by value, so that executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
