"""The five summary tables of processed orders, refreshed on every batch run.

Exact distinct customer counts are aggregated in two stages, by (group, customer) and then by
group, so a high-volume customer or day does not cause task skew.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    try_sum,
)

from orderloom.functions.money import revenue_desc
from orderloom.operators.enrich import DAY_COLUMNS


class SummaryAggregates(NamedTuple):
    """Aggregate expressions that differ between order-level and pre-aggregated input."""

    orders: Callable[[], Column]
    customers: Callable[[], Column]
    items: Callable[[], Column]
    mean: Callable[[str], Column]


ORDER_AGGREGATES = SummaryAggregates(
    orders=lambda: count("*"),
    customers=lambda: count_distinct("customer_id"),
    items=lambda: try_sum("whole_quantity"),
    mean=avg,
)


def daily_summary(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers, revenue and discounts by day.

    ``conversion_rate`` is the number of orders per customer.
    """
    return (
        orders.groupBy(*DAY_COLUMNS, "order_weekday", "is_weekend")
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            F.sum("total_amount").alias("total_revenue"),
            avg("total_amount").alias("avg_order_value"),
            F.max("total_amount").alias("max_order_value"),
            F.min("total_amount").alias("min_order_value"),
            try_sum("whole_quantity").alias("total_items_sold"),
            avg("discount_percentage").alias("avg_discount_rate"),
            count_if("is_discounted").alias("discounted_orders"),
            count_if("is_high_value").alias("high_value_orders"),
            count_if("is_prime_member").alias("prime_orders"),
        )
        .withColumn("conversion_rate", col("total_orders") / col("unique_customers"))
    )


def product_performance(
    orders: DataFrame, figures: SummaryAggregates = ORDER_AGGREGATES
) -> DataFrame:
    """Aggregate sales and buyers by product and category, and add a global revenue rank."""
    return with_revenue_rank(
        orders.groupBy("product_name", "category").agg(
            figures.orders().alias("order_count"),
            figures.items().alias("total_quantity"),
            F.sum("total_amount").alias("total_revenue"),
            figures.mean("total_amount").alias("avg_order_value"),
            figures.mean("discount_percentage").alias("avg_discount"),
            figures.customers().alias("unique_buyers"),
            figures.mean("revenue_per_item").alias("avg_item_price"),
        )
    )


def with_revenue_rank(summary: DataFrame) -> DataFrame:
    """Add ``revenue_rank``, a dense rank by descending ``total_revenue``.

    The unpartitioned window runs in a single task. This is fine for a summary that is the size of
    the product catalogue and stored as one file, but does not scale to an orders table.
    """
    window = Window.orderBy(revenue_desc("total_revenue"))
    return summary.withColumn("revenue_rank", dense_rank().over(window))


def customer_segments(
    orders: DataFrame, figures: SummaryAggregates = ORDER_AGGREGATES
) -> DataFrame:
    """Aggregate spending and browsing metrics by age segment, location and membership."""
    return (
        orders.groupBy("customer_segment", "customer_location", "is_prime_member")
        .agg(
            figures.customers().alias("unique_customers"),
            figures.orders().alias("total_orders"),
            F.sum("total_amount").alias("total_revenue"),
            figures.mean("total_amount").alias("avg_order_value"),
            figures.mean("whole_age").alias("avg_age"),
            figures.items().alias("total_items"),
            figures.mean("items_viewed").alias("avg_items_viewed"),
            figures.mean("session_duration_seconds").alias("avg_session_duration"),
        )
        .withColumn(
            "orders_per_customer", col("total_orders") / col("unique_customers")
        )
    )


def payment_device_analysis(
    orders: DataFrame, figures: SummaryAggregates = ORDER_AGGREGATES
) -> DataFrame:
    """Aggregate transactions, revenue and users by payment method and device."""
    return orders.groupBy("payment_method", "device_type").agg(
        figures.orders().alias("transaction_count"),
        F.sum("total_amount").alias("total_revenue"),
        figures.mean("total_amount").alias("avg_transaction_value"),
        figures.customers().alias("unique_users"),
    )


def hourly_patterns(
    orders: DataFrame, figures: SummaryAggregates = ORDER_AGGREGATES
) -> DataFrame:
    """Aggregate orders, revenue and customers by hour of day."""
    return orders.groupBy("order_hour", "day_part").agg(
        figures.orders().alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        figures.mean("total_amount").alias("avg_order_value"),
        figures.customers().alias("unique_customers"),
    )


class SummarySpec(NamedTuple):
    """A summary's compute function and sort order: ``largest`` descending, then ``keys``."""

    compute: Callable[..., DataFrame]
    keys: list[str]
    largest: str | None = None

    def sort_order(self) -> list[Column | str]:
        return [desc(self.largest), *self.keys] if self.largest else list(self.keys)


SUMMARIES = {
    "daily_summary": SummarySpec(daily_summary, DAY_COLUMNS),
    "product_performance": SummarySpec(
        product_performance, ["product_name", "category"], "total_revenue"
    ),
    "customer_segments": SummarySpec(
        customer_segments,
        ["customer_segment", "customer_location", "is_prime_member"],
        "total_revenue",
    ),
    "payment_device_analysis": SummarySpec(
        payment_device_analysis, ["payment_method", "device_type"], "transaction_count"
    ),
    "hourly_patterns": SummarySpec(hourly_patterns, ["order_hour", "day_part"]),
}
