"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; ``queries`` runs them against a directory of tables.
Spark handles partitioning, shuffling and storage. NumPy and Arrow only process one bounded batch
or group at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
