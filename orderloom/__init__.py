"""Spark-based order analytics for an online shop.

``functions`` builds Column expressions, ``operators`` and ``models`` transform DataFrames,
``sources`` handles I/O, ``plans`` and ``streaming`` compose these into jobs, and
``queries`` runs them against a directory of input tables.
"""

__version__ = "0.1.0"
