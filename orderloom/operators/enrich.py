"""Order enrichment: calendar, segment, size and discount features, and batch lineage."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, hour, lit

from orderloom.functions import dates, labels, money
from orderloom.schemas import MONEY_FIELDS

DAY_COLUMNS = ["order_year", "order_month", "order_day"]

# The columns of the processed table, in their published order.
PROCESSED_COLUMNS = """
    order_id order_timestamp order_year order_month order_day order_hour order_weekday order_week
    order_quarter is_weekend day_part customer_id customer_age customer_location customer_segment
    is_returning_customer is_prime_member product_name category quantity price revenue_per_item
    subtotal discount_percentage discount_amount total_amount is_discounted order_size_category
    is_high_value payment_method shipping_method device_type referral_source promo_code_used
    estimated_delivery_days session_duration_seconds items_viewed processing_timestamp etl_batch_id
""".split()

# Quantity and age truncated to integers without narrowing to 32 bits, as the summaries require.
INTEGER_COLUMNS = ["whole_quantity", "whole_age"]


@cache
def _features() -> dict[str, Column]:
    timestamp = col("order_timestamp")
    total = col("total_amount")
    return dates.time_features(timestamp) | {
        "day_part": labels.day_part(hour(timestamp)),
        "customer_segment": labels.customer_segment(col("customer_age")),
        "order_size_category": labels.order_size(total),
        "is_high_value": labels.is_high_value(total),
        "is_discounted": money.is_discounted(col("discount_percentage")),
        "revenue_per_item": money.revenue_per_item(total, col("quantity")),
        "whole_quantity": col("quantity").try_cast("long"),
        "whole_age": col("customer_age") - col("customer_age") % 1,
    }


@cache
def _output_casts() -> dict[str, Column]:
    types = dict.fromkeys(MONEY_FIELDS, "double") | {
        "quantity": "int",
        "customer_age": "int",
    }
    return {name: col(name).try_cast(dtype) for name, dtype in types.items()}


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Add the batch path's features to ``current_orders``, then apply ``cast_order_types``."""
    return cast_order_types(orders.withColumns(_features()))


def cast_order_types(orders: DataFrame) -> DataFrame:
    """Cast amounts to double, and truncate quantity and age to int (null on overflow)."""
    casts = {
        name: cast for name, cast in _output_casts().items() if name in orders.columns
    }
    return orders.withColumns(casts)


def batch_lineage(job_name: str, now: datetime) -> dict[str, Column]:
    """Return the lineage columns that identify which job run wrote a row."""
    run_ts = dates.timestamp_literal(now)
    suffix = dates.format_batch_timestamp(run_ts, fraction=False)
    return {
        "processing_timestamp": run_ts,
        "etl_batch_id": concat(lit(f"{job_name}_"), suffix),
    }


def select_processed(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``PROCESSED_COLUMNS`` in order, skipping missing ones, followed by ``extra_cols``."""
    available = set(orders.columns)
    return orders.select(
        *[name for name in PROCESSED_COLUMNS if name in available], *extra_cols
    )


def process_orders(
    orders: DataFrame, job_name: str, now: datetime, *extra_cols: str
) -> DataFrame:
    """Transform ``current_orders`` to the processed table schema, followed by ``extra_cols``."""
    return select_processed(
        enrich_orders(orders).withColumns(batch_lineage(job_name, now)), *extra_cols
    )
