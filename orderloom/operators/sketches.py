"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_trunc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    xxhash64,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.operators.metrics import SERIES_KEYS, series_points

# 2**15 registers give a standard error of 0.6% and use at most 32 KB.
_HLL_PRECISION = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Keeps the count error for each key below 0.05% of the total row count.
_TRACKED_KEYS = 10_000


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customers per day and category."""
    # Hash the ids because the sketch ignores empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION)
    return orders.groupBy(
        to_date("order_timestamp").alias("order_day"), "category"
    ).agg(count("*").alias("order_count"), customer_sketch.alias("customers"))


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate unique customers per day, week and month.

    Returns both per-category rows and a total for each period.
    """
    day = col("order_day")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    unpivoted = sketches.withColumns(period_starts).unpivot(
        ["category", "order_count", "customers"],
        list(period_starts),
        "grain",
        "period_start",
    )
    period_keys = ["grain", "period_start"]
    return (
        unpivoted.groupingSets(
            [[*period_keys, "category"], period_keys], *period_keys, "category"
        )
        .agg(
            (grouping("category") == 1).alias("is_total"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
        .select(*period_keys, "is_total", "category", "order_count", "approx_customers")
    )


def _percentiles(value_col: str, percents: Sequence[int]) -> list[Column]:
    """Return approximate percentile columns, such as ``p50``, computed from a single sketch."""
    estimates = percentile_approx(
        value_col, [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return [estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)]


def order_value_quantiles(
    orders: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per category and month."""
    month = month_start(col("order_timestamp")).alias("order_month")
    return orders.groupBy("category", month).agg(
        count("*").alias("order_count"), *_percentiles("total_amount", percents)
    )


def metric_percentiles(
    points: DataFrame,
    metric_names: Collection[str],
    percents: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Estimate hourly percentiles for each series of the given metrics."""
    return (
        series_points(points.filter(col("metric_name").isin(list(metric_names))))
        .groupBy(*SERIES_KEYS, date_trunc("hour", "ts").alias("hour_start"))
        .agg(
            count("*").alias("point_count"),
            F.max("metric_value").alias("max_value"),
            *_percentiles("metric_value", percents),
        )
    )


def hot_partition_keys(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers with at least ``min_share`` of a week's events, which can overload a shard.

    The threshold is 75% of ``min_share`` to avoid false negatives from estimation error.
    """
    threshold = 0.75 * min_share
    max_hot_keys = int(1 / threshold) + 1
    max_tracked = max(_TRACKED_KEYS, 20 * max_hot_keys)
    top_k = call_function(
        "approx_top_k", col("customer_id"), lit(max_hot_keys), lit(max_tracked)
    )
    return (
        events.dropna(subset="customer_id")
        .groupBy(week_start(col("arrived_at")).alias("week_start"))
        .agg(count("*").alias("week_events"), top_k.alias("busiest"))
        .select("*", inline("busiest").alias("customer_id", "approx_events"))
        .filter(col("approx_events") >= threshold * col("week_events"))
        .select("week_start", "customer_id", "week_events", "approx_events")
    )
