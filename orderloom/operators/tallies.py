"""Partial aggregates per day and group that roll up into the all-time summaries.

Distinct customer counts are not additive across days, but counts of first-time customers in each
group (``newcomers``) are. A day's aggregates depend only on that day and earlier ones, so a
late-arriving order does not invalidate prior days. There are at most two rows per day and group,
regardless of order volume.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from orderloom.operators.enrich import DAY_COLUMNS
from orderloom.operators.joins import fits_broadcast
from orderloom.operators.summaries import SUMMARIES, SummaryAggregates
from orderloom.session import materialize

SUMMARY_GROUP_KEYS = {
    name: spec.keys for name, spec in SUMMARIES.items() if spec.keys != DAY_COLUMNS
}

_KEYS = list(dict.fromkeys(key for keys in SUMMARY_GROUP_KEYS.values() for key in keys))
_AMOUNTS = [
    "total_amount",
    "discount_percentage",
    "revenue_per_item",
    "whole_age",
    "items_viewed",
    "session_duration_seconds",
]
_ROLLUP_AGGREGATES = SummaryAggregates(
    orders=lambda: F.sum("orders"),
    customers=lambda: F.sum("newcomers"),
    items=lambda: F.sum("items").try_cast("long"),
    mean=lambda name: try_divide(F.sum(name), F.sum(f"{name}_count")),
)


def tally_days(recent: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``summary`` and day for the ``recent`` processed orders.

    ``earlier`` contains the orders from all prior days. If the recent customers are small enough
    to broadcast, their purchase history is found in one scan of ``earlier`` without a shuffle.
    Otherwise, all of ``earlier`` is included in the new-customer aggregation.
    """
    history = earlier.select("customer_id", *_KEYS)
    customers = recent.select("customer_id").distinct()
    if history.take(1) and fits_broadcast(customers):
        history = materialize(
            history.join(broadcast(customers), "customer_id", "left_semi")
        )

    orders = recent.withColumn("day", struct(*DAY_COLUMNS))
    # Counting new customers needs a row per customer and group, so each task handles one summary.
    new_customer_counts = [
        _count_new_customers(orders, history, keys).select(
            lit(name).alias("summary"), "day.*", "*"
        )
        for name, keys in SUMMARY_GROUP_KEYS.items()
    ]
    partial_aggs = [_daily_totals(recent), *new_customer_counts]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_aggs
    ).drop("day")


def rollup_summary(daily_aggs: DataFrame, name: str) -> DataFrame:
    """Roll up daily aggregates into one of the summaries in ``SUMMARY_GROUP_KEYS``.

    The result is equivalent to computing the summary directly from the underlying orders.
    """
    return SUMMARIES[name].compute(
        daily_aggs.filter(col("summary") == name), _ROLLUP_AGGREGATES
    )


def _daily_totals(orders: DataFrame) -> DataFrame:
    """Compute totals per day and group for every summary in a single scan."""

    def is_grouped_by(keys: list[str]) -> Column:
        return reduce(and_, [grouping(key) == int(key not in keys) for key in _KEYS])

    summary_name = coalesce(
        *[when(is_grouped_by(keys), name) for name, keys in SUMMARY_GROUP_KEYS.items()]
    )
    grouping_sets = [[*DAY_COLUMNS, *keys] for keys in SUMMARY_GROUP_KEYS.values()]
    return orders.groupingSets(grouping_sets, *DAY_COLUMNS, *_KEYS).agg(
        summary_name.alias("summary"),
        count("*").alias("orders"),
        F.sum(col("whole_quantity").cast("decimal(28,0)")).alias("items"),
        *[F.sum(col(name).cast("double")).alias(name) for name in _AMOUNTS],
        *[count(name).alias(f"{name}_count") for name in _AMOUNTS],
    )


def _count_new_customers(
    orders: DataFrame, history: DataFrame, keys: list[str]
) -> DataFrame:
    customer_keys = ["customer_id", *keys]
    return (
        orders.select(*customer_keys, "day")
        .unionByName(history.select(customer_keys), allowMissingColumns=True)
        .groupBy(customer_keys)
        .agg(
            F.min("day").alias("day"), bool_and(col("day").isNotNull()).alias("is_new")
        )
        .filter("is_new")
        .groupBy("day", *keys)
        .agg(count("*").alias("newcomers"))
    )
