"""Operators that prepare a text corpus for training language models.

Spark handles partitioning and shuffling, while each task operates on NumPy and Arrow arrays. Task
code is pickled by value and shipped with each job, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
