"""Operators that turn a raw text corpus into training data.

Each module holds one operator as DataFrame-in, DataFrame-out functions, and one query that runs
it over the ``documents`` (or ``embeddings``) table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks are sent whole, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
