"""Sales trends over time. All functions take the output of ``current_orders``.

Orders are aggregated by day, week or month before any window function runs, so window size depends
on the number of calendar periods or catalogue entries, not on the number of orders.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from orderloom.functions.dates import month_start, week_start
from orderloom.functions.evaluation import with_once
from orderloom.functions.money import revenue_desc, money_as_decimal
from orderloom.session import materialize

CHANGE_DIMENSIONS = (
    "category",
    "customer_location",
    "device_type",
    "payment_method",
    "referral_source",
)

# A standard deviation below one cent is too small to give a meaningful z-score.
_MIN_STDDEV = 0.01


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue by category and day. Days without orders are omitted."""
    return orders.groupBy(
        "category", to_date("order_timestamp").alias("order_day")
    ).agg(F.sum("total_amount").alias("revenue"))


def _over_day_range(aggregate: Column, start: int, end: int) -> Column:
    """Apply an aggregate per category over day offsets ``start`` to ``end`` from the current row."""
    day_window = Window.partitionBy("category").orderBy(unix_date("order_day"))
    return aggregate.over(day_window.rangeBetween(start, end))


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily category revenue with 7-day average, week-over-week and month-to-date metrics."""
    week_ago = zeroifnull(_over_day_range(F.sum("revenue"), -7, -7))
    mtd_window = Window.partitionBy("category", month_start(col("order_day"))).orderBy(
        "order_day"
    )
    return daily_revenue(orders).withColumns(
        {
            "avg_7_days": _over_day_range(F.sum("revenue"), -6, 0) / 7,
            "week_ago_revenue": week_ago,
            "week_ratio": try_divide("revenue", week_ago),
            "month_to_date": F.sum("revenue").over(mtd_window),
        }
    )


def revenue_anomalies(
    orders: DataFrame, window_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Return the days on which a category's absolute revenue z-score exceeds ``threshold``.

    The baseline is the preceding ``window_days`` days. A day without orders counts as zero revenue
    and can be flagged as a slump. Gaps are filled for at most ``window_days`` days, because after
    that the baseline has zero variance.
    """
    daily = materialize(daily_revenue(orders.dropna(subset="category")))
    day = col("order_day")
    day_window = Window.partitionBy("category").orderBy("order_day")
    gap_end = least(date_sub(lead(day).over(day_window), 1), date_add(day, window_days))
    gap_filled = (
        daily.withColumns(
            {"first_day": F.min(day).over(day_window), "gap_end": gap_end}
        )
        .withColumn("gap_end", least("gap_end", daily.agg(F.max(day)).scalar()))
        .withColumn("day", explode(sequence(day, "gap_end")))
        .withColumn("revenue", when(col("day") == day, col("revenue")).otherwise(0.0))
        .withColumn("order_day", col("day"))
    )

    history = col("history")
    mean = col("expected_revenue")
    missing_days = window_days - size(history)
    sum_squares = F.aggregate(
        history, missing_days * mean**2, lambda acc, x: acc + (x - mean) ** 2
    )
    z_score = try_divide(col("revenue") - mean, col("spread"))
    return (
        gap_filled.withColumn(
            "history", _over_day_range(collect_list("revenue"), -window_days, -1)
        )
        .filter(day >= date_add("first_day", window_days))
        .withColumn(
            "expected_revenue",
            F.aggregate(history, lit(0.0), lambda acc, x: acc + x) / window_days,
        )
        .transform(with_once, "spread", sqrt(sum_squares / (window_days - 1)))
        .filter((col("spread") >= _MIN_STDDEV) & (F.abs(z_score) > threshold))
        .select(
            "category",
            "order_day",
            "revenue",
            "expected_revenue",
            "spread",
            z_score.alias("z_score"),
            when(z_score > 0, "spike").otherwise("slump").alias("direction"),
        )
    )


def weekly_category_leaders(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by revenue per category and week, with their previous week's rank."""
    week = week_start(col("order_timestamp")).alias("week_start")
    category_window = Window.partitionBy("week_start", "category")
    rank = row_number().over(
        category_window.orderBy(revenue_desc("revenue"), "product_name")
    )
    ranked = (
        orders.dropna(subset=["product_name", "category"])
        .groupBy(week, "category", "product_name")
        .agg(F.sum("total_amount").alias("revenue"))
        .select(
            "week_start",
            "category",
            rank.alias("sales_rank"),
            "product_name",
            "revenue",
        )
        .withColumn(
            "revenue_share", col("revenue") / F.sum("revenue").over(category_window)
        )
    )
    product_window = Window.partitionBy("category", "product_name").orderBy(
        unix_date("week_start")
    )
    previous_rank = F.max("sales_rank").over(product_window.rangeBetween(-7, -7))
    return ranked.withColumn("previous_rank", previous_rank).filter(
        col("sales_rank") <= top_n
    )


def revenue_change_drivers(
    orders: DataFrame,
    before: date,
    after: date,
    dimensions: Sequence[str] = CHANGE_DIMENSIONS,
) -> DataFrame:
    """Break down the revenue change between the months of two dates by each dimension."""
    month = month_start(col("order_timestamp"))
    months = {
        "revenue_before": before.replace(day=1),
        "revenue_after": after.replace(day=1),
    }

    def sum_month_revenue(first_day: date) -> Column:
        amounts = when(col("month") == first_day, col("amount"))
        return money_as_decimal(zeroifnull(F.sum(amounts)))

    change = col("revenue_after") - col("revenue_before")
    rank_window = Window.partitionBy("dimension_name").orderBy(
        F.abs(change).desc(), asc_nulls_last("dimension_value")
    )
    return (
        orders.filter(month.isin(*months.values()))
        .withColumns({"month": month, "amount": money_as_decimal(col("total_amount"))})
        .unpivot(
            ["month", "amount"], list(dimensions), "dimension_name", "dimension_value"
        )
        .groupBy("dimension_name", "dimension_value")
        .agg(
            *[
                sum_month_revenue(first_day).alias(name)
                for name, first_day in months.items()
            ]
        )
        .withColumn("revenue_change", money_as_decimal(change))
        .withColumn("driver_rank", row_number().over(rank_window))
    )
