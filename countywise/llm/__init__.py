"""Operators that clean, score, search and pack text for language-model training.

Functions of this package that run inside Spark tasks travel to the executors by value,
so only the driver needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
