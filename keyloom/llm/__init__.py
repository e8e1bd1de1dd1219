"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames and the query that applies it to a folder of
tables. The functions that run in Python workers are shipped by value, so executors need
numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
