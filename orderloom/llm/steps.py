"""Arrow batch processing and materialization helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from orderloom.session import materialize, overridden

BATCH_BYTES = 4 * 1024**2


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, since a task's working arrays are many times larger."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Map each Arrow batch of ``df`` to zero or more batches, each given as a dict of columns."""
    limit_arrow_batch_size(df.sparkSession)

    def transform_batches(batches):
        for batch in batches:
            yield from map(pa.record_batch, transform(batch))

    return df.mapInArrow(transform_batches, schema)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files.

    When materialized tables are joined, both sides read directly from a shuffle, which lets
    adaptive query execution split a skewed key across tasks.
    """
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with overridden(df.sparkSession, cleanup_conf):
        return materialize(df)


def store_narrow_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow table with ``store``, coalescing it to two files per core.

    Shuffle partitions are sized for the text data. Writing one small file per partition would cost
    more in file creation and reopening than computing the rows does.
    """
    return store(df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism))


def hash_uniform(key: Column, seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``key`` and ``seed``."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
