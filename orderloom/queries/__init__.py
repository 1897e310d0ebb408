"""Predefined queries over a folder of the shop's input tables.

Each query takes a SparkSession and that folder, and returns a DataFrame. Queries that persist data
write to a new folder under ``spark.checkpoint.dir`` and return the data read back from it.
"""
