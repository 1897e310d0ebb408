"""Join helpers for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not true when one side has just been reduced to one row per key. These helpers cover that case.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from orderloom.session import target_parallelism

BROADCAST_BYTES = 64 * 1024**2

_ROW_BYTES = 48
_FIELD_BYTES = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan a flat DataFrame and check whether its estimated size is within ``BROADCAST_BYTES``."""
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype == "string":
            row_bytes += coalesce(octet_length(name), lit(0))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it passes ``fits_broadcast``."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, salt_by: Column
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, salting to spread hot keys across tasks.

    ``salt_by`` must vary within a key. Each table row is replicated only for the salts its key has
    in ``rows``, which limits replication of rare keys and drops unmatched keys early.
    """
    salt = pmod(xxhash64(salt_by), lit(target_parallelism(rows.sparkSession)))
    salted = rows.withColumn("_salt", salt)
    salted_keys = salted.select(*keys, "_salt").distinct()
    return salted.join(table.join(salted_keys, list(keys)), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, salt_by: Column
) -> DataFrame:
    """Broadcast join ``table`` if small, else use ``salted_join``. Both read ``table`` twice."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, salt_by)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all of its columns, using null-safe equality.

    Intended for high-cardinality keys without skew. Small key sets are broadcast to avoid
    shuffling ``rows``.
    """
    return _join_on_keys(rows, keys, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with no null-safe match in ``keys``, the complement of ``semi_join``."""
    return _join_on_keys(rows, keys, "left_anti")


def push_down_key_filter(rows: DataFrame, keys: DataFrame, limit: int) -> DataFrame:
    """Pre-filter ``rows`` to a superset of the ``semi_join`` result using predicate pushdown.

    Filters on the first column of ``keys``, unless it has nulls or over ``limit`` distinct values.
    """
    key = keys.columns[0]
    values = [row[0] for row in keys.select(key).distinct().take(limit + 1)]
    return (
        rows
        if len(values) > limit or None in values
        else rows.filter(col(key).isin(values))
    )


def _join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = keys.distinct().toDF(*[f"_listed_{name}" for name in keys.columns])
    conditions = [col(name).eqNullSafe(col(f"_listed_{name}")) for name in keys.columns]
    return rows.join(broadcast_if_small(distinct_keys), conditions, how)
