"""Skew-resistant prefix and suffix scans over each key's ordered rows.

A window partitioned by customer sorts all of the guest account's rows in one task. This module
range-partitions by key and sort columns instead, so a hot key spans many evenly sized partitions.
Each partition is scanned independently. Only its first and last keys can cross a partition
boundary, so at most two partial aggregates per partition are needed to complete the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from orderloom.session import materialize, target_parallelism

_SLICE = "_slice"
_KEY = "_key"


@dataclass(frozen=True)
class Scan:
    """A running aggregate over preceding rows, or following rows if ``backwards`` is set."""

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return self.fold(value).over(self._passed_rows(partition_cols, sort_cols))

    def _passed_rows(
        self, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def _nearest_non_null(value: Column, backwards: bool) -> Scan:
    agg_fn = min_by if backwards else max_by
    return Scan(
        value,
        fold=lambda values: last(values, ignorenulls=True),
        summarise=lambda values, sort_key: agg_fn(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=coalesce,
        backwards=backwards,
    )


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the key's preceding rows."""
    return _nearest_non_null(value, backwards=False)


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null ``value`` in the key's following rows."""
    return _nearest_non_null(value, backwards=True)


def sum_before(value: Column) -> Scan:
    """Build a scan that sums ``value`` over the key's preceding rows (0 for the first row)."""
    return Scan(
        value,
        fold=F.sum,
        summarise=lambda values, _: F.sum(values),
        merge=lambda local_sum, offset: zeroifnull(local_sum) + zeroifnull(offset),
    )


def scan_by_key(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add a column for each scan. Rows that contribute a value must not tie on ``sort_cols``."""
    repartitioned = df.repartitionByRange(
        target_parallelism(df.sparkSession), *keys, *sort_cols
    )
    # Range bounds are sampled, so materialize first to keep the partition ids stable.
    tagged = materialize(repartitioned.withColumn(_SLICE, spark_partition_id()))
    # If there are no key columns, use a constant key for all rows.
    tagged = tagged.withColumn(_KEY, struct(*keys) if keys else isnull(_SLICE))
    group_cols = [_SLICE, _KEY]

    boundary_keys = tagged.groupBy(_SLICE).agg(
        explode(array(F.min(_KEY), F.max(_KEY))).alias(_KEY)
    )
    partial_aggs = (
        tagged.join(broadcast(boundary_keys), group_cols, "left_semi")
        .groupBy(group_cols)
        .agg(
            *[
                s.summarise(s.value, struct(*sort_cols)).alias(name)
                for name, s in scans.items()
            ]
        )
    )
    carry_exprs = [
        s.over(col(name), [_KEY], [_SLICE]).alias(name) for name, s in scans.items()
    ]
    carry_df = partial_aggs.select(*group_cols, struct(*carry_exprs).alias("_outside"))

    result_cols = {
        name: scan.merge(
            scan.over(scan.value, group_cols, sort_cols), col("_outside")[name]
        )
        for name, scan in scans.items()
    }
    joined = tagged.join(broadcast(carry_df), group_cols, "left")
    return joined.withColumns(result_cols).drop(*group_cols, "_outside")
