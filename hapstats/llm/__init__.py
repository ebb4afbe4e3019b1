"""Operators that clean, filter, score and pack text corpora for language-model training.

Python functions of this package travel with Spark's tasks, so executors need
no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
