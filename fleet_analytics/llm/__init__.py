"""Operators that prepare text corpora for training language models.

Functions that run in Python on the executors travel with their code, so a
cluster needs numpy and pyarrow but not this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
