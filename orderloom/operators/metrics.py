"""Service metrics: time series, rollups and monitoring panel curves.

A series is identified by its namespace, name and dimensions. Points with null values are ignored,
and points are not deduplicated.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    concat_ws,
    count_if,
    explode,
    forall,
    get,
    lit,
    raise_error,
    sort_array,
    transform,
    when,
)

from orderloom.functions.dates import timestamp_literal, period_start

METRIC_KEYS = ["metric_namespace", "metric_name"]
SERIES_KEYS = [*METRIC_KEYS, "dims"]


def format_dimensions(dimensions: Column) -> Column:
    """Format dimensions as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = transform(
        sort_array(dimensions), lambda d: concat_ws("=", d["dim_name"], d["dim_value"])
    )
    return array_join(pairs, ",")


def dimension(dimensions: Column, name: Column | str) -> Column:
    """Return the value of the named dimension, or null if it is missing."""
    position = array_position(dimensions["dim_name"], name).cast("int")
    return get(dimensions, position - 1)["dim_value"]


def _drop_null_values(points: DataFrame) -> DataFrame:
    return points.filter(col("metric_value").isNotNull())


def series_points(points: DataFrame) -> DataFrame:
    """Drop points with null values and add the ``dims`` column used in the series key."""
    return _drop_null_values(points).withColumn(
        "dims", format_dimensions(col("dimensions"))
    )


def select_series(
    points: DataFrame,
    namespace: str,
    name: str,
    dimensions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the points for one metric whose dimensions include all of ``dimensions``."""
    predicate = (col("metric_namespace") == namespace) & (col("metric_name") == name)
    for dim_name, value in (dimensions or {}).items():
        predicate &= dimension(col("dimensions"), dim_name) == value
    return points.filter(predicate)


def _statistics(count: Column, total: Column, max_value: Column) -> list[Column]:
    return [
        count.alias("point_count"),
        total.alias("sum_value"),
        (total / count).alias("avg_value"),
        max_value.alias("max_value"),
    ]


def metric_rollup(points: DataFrame, seconds: int) -> DataFrame:
    """Compute count, sum, mean and max per series and epoch-aligned period. Supports streaming."""
    return (
        series_points(points)
        .groupBy(*SERIES_KEYS, period_start(col("ts"), seconds).alias("period_start"))
        .agg(*_statistics(F.count("*"), F.sum("metric_value"), F.max("metric_value")))
    )


def metric_rollups(
    points: DataFrame, lengths: Sequence[int] = (60, 300, 3600)
) -> DataFrame:
    """Compute ``metric_rollup`` for several period lengths from one fine-grained rollup."""
    start = period_start(col("period_start"), col("period_seconds")).alias(
        "period_start"
    )
    return (
        metric_rollup(points, math.gcd(*lengths))
        .withColumn("period_seconds", explode(lit(sorted(set(lengths)))))
        .groupBy(*SERIES_KEYS, "period_seconds", start)
        .agg(*_statistics(F.sum("point_count"), F.sum("sum_value"), F.max("max_value")))
    )


def evaluate_selectors(points: DataFrame, selectors: DataFrame) -> DataFrame:
    """Compute each selector's statistic as ``observed``, per matching series and non-empty period.

    A selector, such as a panel curve or an alarm rule, specifies a metric, required dimensions,
    a ``statistic`` and ``period_seconds``. Its other columns are passed through, along with the
    series' ``stack`` dimension. ``points`` may be a streaming DataFrame.
    """
    passthrough_cols = [
        c for c in selectors.columns if c not in (*METRIC_KEYS, "dimensions")
    ]
    dimensions = col("dimensions")
    has_dimensions = forall(
        "required",
        lambda entry: dimension(dimensions, entry["dim_name"]) == entry["dim_value"],
    )
    statistic = col("statistic")
    observed = (
        when(statistic == "Sum", F.sum("metric_value"))
        .when(statistic == "Average", avg("metric_value"))
        .when(statistic == "Maximum", F.max("metric_value"))
        .otherwise(raise_error(concat_ws(" ", lit("Unknown statistic"), statistic)))
    )
    return (
        _drop_null_values(points)
        .join(selectors.withColumnRenamed("dimensions", "required"), METRIC_KEYS)
        .filter(has_dimensions)
        .groupBy(
            *passthrough_cols,
            format_dimensions(dimensions).alias("dims"),
            dimension(dimensions, "stack").alias("stack"),
            period_start(col("ts"), col("period_seconds")).alias("period_start"),
        )
        .agg(observed.alias("observed"))
    )


def panel_curves(points: DataFrame, curves: DataFrame) -> DataFrame:
    """Compute the monitoring panel curves. Periods with no points are omitted."""
    return evaluate_selectors(points, curves).select(
        "curve_name", "dims", "period_start", "panel", "statistic", "observed"
    )


def trailing_totals(
    points: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Sum each series over ``[now - lookback, now)``. ``total`` is 0 if no points are in range."""
    in_window = (col("ts") >= timestamp_literal(now - lookback)) & (
        col("ts") < timestamp_literal(now)
    )
    return (
        series_points(points)
        .groupBy(SERIES_KEYS)
        .agg(
            F.sum(when(in_window, col("metric_value")).otherwise(0.0)).alias("total"),
            count_if(in_window).alias("point_count"),
        )
    )
