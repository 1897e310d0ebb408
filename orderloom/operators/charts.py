"""Queries for the business dashboard's six charts, filters and breakdowns.

All functions take processed or enriched orders.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    lit,
    make_date,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    try_subtract,
    when,
    zeroifnull,
)

from orderloom.functions.dates import timestamp_literal
from orderloom.functions.money import (
    actual_discount_amount,
    discount_rate,
    revenue_desc,
)
from orderloom.operators.enrich import DAY_COLUMNS
from orderloom.session import materialize

SUBTOTAL_ROWS_PER_TASK = 500_000

MEASURES: dict[str, Callable[[], Column]] = {
    "order_count": lambda: count("*"),
    "unique_customers": lambda: count_distinct("customer_id"),
    "total_revenue": lambda: F.sum("total_amount"),
    "avg_order_value": lambda: avg("total_amount"),
}


def aggregate_by_dimensions(
    orders: DataFrame,
    dimensions: Sequence[Column | str],
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Group orders by ``dimensions`` and compute the selected ``MEASURES``."""
    return orders.groupBy(*dimensions).agg(
        *[MEASURES[name]().alias(name) for name in measures]
    )


def aggregate_with_subtotals(orders: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute all measures for every grouping set of ``dimensions``, labelled in ``grouped_by``.

    ``cube`` would shuffle each customer once per grouping set. Instead, orders are pre-aggregated
    by customer and dimensions, which leaves few rows even for a hot key, and each customer's
    grouping sets are then aggregated within one partition.

    Spark would size those partitions by their input, before it is exploded per grouping set. The
    pre-aggregated rows are therefore materialized to shared storage and counted, and the number of
    partitions scales with that count.
    """
    customer_totals = aggregate_by_dimensions(
        orders, ["customer_id", *dimensions], ["order_count", "total_revenue"]
    )
    customer_totals = materialize(customer_totals)
    num_sets = 2 ** len(dimensions)
    cores = orders.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, customer_totals.count() * num_sets // SUBTOTAL_ROWS_PER_TASK + 1
    )
    grouping_mask = explode(sequence(lit(0), lit(num_sets - 1)))
    is_grouped = {
        name: bit_get("subset", lit(i)) == 1 for i, name in enumerate(dimensions)
    }
    sums = [F.sum(name).alias(name) for name in ("order_count", "total_revenue")]
    grouping_label = concat_ws(
        ",", *[when(is_grouped[name], name) for name in dimensions]
    )
    return (
        customer_totals.repartition(num_partitions, "customer_id")
        .withColumn("subset", grouping_mask)
        .withColumns({name: when(is_grouped[name], col(name)) for name in dimensions})
        .groupBy("customer_id", "subset", *dimensions)
        .agg(*sums)
        .groupBy("subset", *dimensions)
        .agg(*sums, count("customer_id").alias("unique_customers"))
        .withColumn(
            "grouped_by", when(grouping_label == "", "all").otherwise(grouping_label)
        )
        .withColumn("avg_order_value", col("total_revenue") / col("order_count"))
        .select("grouped_by", *dimensions, *MEASURES)
    )


def filter_orders(
    orders: DataFrame,
    segments: Collection[str] | None = None,
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Apply the dashboard filters. ``end`` is exclusive, and ``None`` disables a filter.

    The time range is also applied to the date columns to enable partition pruning.
    """
    partition_date = make_date(*DAY_COLUMNS)
    if segments is not None:
        orders = orders.filter(col("customer_segment").isin(list(segments)))
    if categories is not None:
        orders = orders.filter(col("category").isin(list(categories)))
    if start is not None:
        orders = orders.filter(col("order_timestamp") >= timestamp_literal(start))
        orders = orders.filter(partition_date >= to_date(timestamp_literal(start)))
    if end is not None:
        orders = orders.filter(col("order_timestamp") < timestamp_literal(end))
        orders = orders.filter(partition_date < timestamp_literal(end))
    return orders


def _share_columns(aggregated: DataFrame, *measures: str) -> list[Column]:
    """Return each measure as a share of its total. The one subquery reuses the input's shuffle."""
    totals = aggregated.agg(
        struct(*[F.sum(name).alias(name) for name in measures])
    ).scalar()
    return [col(name) / totals[name] for name in measures]


def segment_distribution(orders: DataFrame) -> DataFrame:
    """Return order and customer counts and shares for each generational segment."""
    counts = aggregate_by_dimensions(
        orders, ["customer_segment"], ["order_count", "unique_customers"]
    )
    order_share, customer_share = _share_columns(
        counts, "order_count", "unique_customers"
    )
    return counts.select(
        "customer_segment",
        "order_count",
        order_share.alias("order_share"),
        "unique_customers",
        customer_share.alias("customer_share"),
    )


def sales_heatmap(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by weekday and hour."""
    return aggregate_by_dimensions(
        orders, ["order_weekday", "order_hour"], ["order_count", "total_revenue"]
    )


def sales_heatmap_grid(orders: DataFrame) -> DataFrame:
    """Pivot revenue into one row per weekday, with columns ``hour_00`` to ``hour_23``."""
    hours = [f"hour_{hour:02d}" for hour in range(24)]
    labelled = orders.withColumn("hour", format_string("hour_%02d", "order_hour"))
    return (
        labelled.groupBy("order_weekday")
        .pivot("hour", hours)
        .sum("total_amount")
        .fillna(0.0)
    )


def payment_distribution(orders: DataFrame) -> DataFrame:
    """Return order count and share by payment method."""
    counts = aggregate_by_dimensions(orders, ["payment_method"], ["order_count"])
    return counts.withColumn("order_share", *_share_columns(counts, "order_count"))


def age_bin(age: Column, width: int = 5) -> Column:
    """Round an integer age down to a multiple of ``width``."""
    return try_subtract(age, pmod(age, lit(width)))


def age_histogram(orders: DataFrame, width: int = 5) -> DataFrame:
    """Count orders and customers per age bin, with a separate bin for null ages."""
    bin_start = age_bin(col("customer_age"), width).alias("bin_start")
    return aggregate_by_dimensions(
        orders, [bin_start], ["order_count", "unique_customers"]
    )


def discount_impact(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by discount percentage."""
    return aggregate_by_dimensions(
        orders, ["discount_percentage"], ["order_count", "total_revenue"]
    )


def top_products(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top non-null product names by revenue across categories, breaking ties by name."""
    filtered = orders.filter(col("product_name").isNotNull())
    sales = aggregate_by_dimensions(
        filtered, ["product_name"], ["order_count", "total_revenue"]
    )
    sort_keys = [revenue_desc("total_revenue"), "product_name"]
    rank = row_number().over(Window.orderBy(*sort_keys))
    return (
        sales.orderBy(sort_keys)
        .limit(limit)
        .select(rank.alias("sales_rank"), *sales.columns)
    )


def promo_referral_cost(orders: DataFrame) -> DataFrame:
    """Return order counts, revenue and discount cost by promo code and referral source."""
    rate = discount_rate(col("discount_percentage"))
    cost = actual_discount_amount(col("discount_amount"), col("subtotal"), rate)
    return orders.groupBy("promo_code_used", "referral_source").agg(
        count("*").alias("order_count"),
        count_if(~col("is_returning_customer")).alias("new_customer_orders"),
        F.sum("total_amount").alias("total_revenue"),
        zeroifnull(F.sum(cost)).alias("discount_cost"),
        avg(rate).alias("avg_discount_rate"),
    )
