"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Null versions rank lowest.

    Spark optimizes the ``row_number() == 1`` filter into a window group limit before and after the
    shuffle. Each map task emits one row per key, so a hot key costs its reducer no more than any
    other. Unlike ``max_by`` over a struct, this also allows column pruning.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(col) for col in version_cols])
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def numeric_sort_key(digits: Column) -> Column:
    """Build a key that sorts digit strings numerically.

    Stream sequence numbers are too large for any numeric type, so they cannot be cast.
    """
    return struct(length(digits).alias("length"), digits.alias("digits"))
