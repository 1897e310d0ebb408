"""Readers for the input tables stored at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import INPUT_TABLES
from orderloom.session import use_utc
from orderloom.sources.files import escape_glob
from orderloom.sources.streams import read_file_stream


def read_table(
    spark: SparkSession, folder: str, name: str, infer: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or an inferred one if ``infer`` is set."""
    use_utc(spark)
    reader = spark.read if infer else spark.read.schema(INPUT_TABLES[name])
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A streaming source path cannot be a single file, but a glob matches a file or a directory.
    pattern = f"{escape_glob(folder)}/{name}[.]parquet"
    return read_file_stream(spark, pattern, INPUT_TABLES[name])
