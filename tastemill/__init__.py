"""Recommender-system analytics as Apache Spark jobs.

``sources`` reads and writes data, ``functions`` provides scalar expressions, ``operators`` transforms DataFrames
and fits models, and ``plans`` and ``streaming`` compose these into jobs over a data directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the numpy kernels by value with their tasks, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
