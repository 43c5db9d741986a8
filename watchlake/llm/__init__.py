"""Operators that prepare a corpus of documents or embeddings for model training.

They share these conventions:

- Operators that score or classify rows return every input row, including duplicates, with result
  columns appended. Result columns replace input columns of the same name; all others pass through.
- IDs may be null or duplicated. They label output rows and are never assumed to be unique keys.
- Intermediate tables are written to shared storage, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the numeric kernels by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
