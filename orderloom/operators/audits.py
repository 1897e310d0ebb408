"""Order feed audits: late-arriving data, drift, pricing errors and reconciliation."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from orderloom.functions import labels
from orderloom.functions.dates import month_start, wall_clock
from orderloom.functions.evaluation import with_once
from orderloom.functions.money import discount_rate, money_as_decimal, price_order
from orderloom.operators.latest import latest_per_key
from orderloom.operators.quality import (
    is_valid,
    parse_order_timestamp,
    with_order_timestamp,
)
from orderloom.schemas import DOUBLE, BOOLEAN, LONG, ORDER_FIELDS, STRING


def order_lateness(events: DataFrame) -> DataFrame:
    """Summarize lateness by arrival day, showing how many past date partitions are affected."""
    arrivals = parse_order_timestamp(events).select(
        "sequence_number", "arrived_at", "order_timestamp"
    )
    delay_seconds = (unix_micros("arrived_at") - unix_micros("order_timestamp")) / 1e6
    lateness = (
        arrivals.distinct()
        .groupBy(
            to_date("arrived_at").alias("arrival_day"),
            datediff("arrived_at", "order_timestamp").alias("days_late"),
        )
        .agg(
            count("*").alias("event_count"),
            avg(delay_seconds).alias("avg_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )
    share = col("event_count") / F.sum("event_count").over(
        Window.partitionBy("arrival_day")
    )
    return lateness.select(
        "arrival_day",
        "days_late",
        "event_count",
        share.alias("day_share"),
        "avg_delay_seconds",
        "max_delay_seconds",
    )


def find_stream_batch_mismatches(events: DataFrame) -> DataFrame:
    """Return one row per event and aspect on which the batch and streaming paths disagree."""
    age = col("customer_age")
    total = col("total_amount")
    valid_in_batch = is_valid()
    valid_in_stream = age.isNotNull() & total.isNotNull()

    def compare(aspect: str, batch_value: Column, stream_value: Column) -> Column:
        mismatch = struct(
            lit(aspect).alias("aspect"),
            batch_value.cast("string").alias("batch_value"),
            stream_value.cast("string").alias("stream_value"),
        )
        return when(batch_value != stream_value, mismatch)

    def format_hour(timestamp_col: str) -> Column:
        return date_format(timestamp_col, "yyyy-MM-dd HH")

    value_mismatches = array(
        compare(
            "customer_segment",
            labels.customer_segment(age),
            labels.customer_segment(age, "stream"),
        ),
        compare(
            "is_high_value",
            labels.is_high_value(total),
            labels.is_high_value(total, "stream"),
        ),
        when(
            col("order_timestamp") != col("as_written"),
            compare(
                "order_hour", format_hour("order_timestamp"), format_hour("as_written")
            ),
        ),
    )
    mismatches = when(valid_in_batch & valid_in_stream, value_mismatches).otherwise(
        array(compare("kept", valid_in_batch, valid_in_stream))
    )
    return (
        with_order_timestamp(events)
        .withColumn("as_written", wall_clock(col("order_date")))
        .select("sequence_number", "order_id", inline(mismatches))
        .filter(col("aspect").isNotNull())
        .select("sequence_number", "aspect", "order_id", "batch_value", "stream_value")
        .distinct()
    )


def audit_prices(orders: DataFrame) -> DataFrame:
    """Return the ``current_orders`` with amounts inconsistent with price, quantity and discount.

    Differences over one cent are "mispriced", missing amounts "incomplete", the rest "rounding".
    """
    rate = discount_rate(col("discount_percentage"))
    expected = price_order(col("price"), col("quantity"), rate)
    expected_struct = struct(*[amount.alias(name) for name, amount in expected.items()])
    diffs = {
        name: money_as_decimal(col(name)) - col("expected")[name] for name in expected
    }
    max_abs_diff = greatest(*[F.abs(diff) for diff in diffs.values()])
    finding = (
        when(max_abs_diff > Decimal("0.01"), "mispriced")
        .when(reduce(or_, [diff.isNull() for diff in diffs.values()]), "incomplete")
        .when(max_abs_diff > 0, "rounding")
    )
    return (
        with_once(orders, "expected", expected_struct)
        .select(
            "order_id",
            col("expected.subtotal").alias("expected_subtotal"),
            col("expected.discount_amount").alias("expected_discount"),
            col("expected.total_amount").alias("expected_total"),
            money_as_decimal(diffs["total_amount"]).alias("total_gap"),
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def profile_order_fields(events: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and range of every order field by arrival month.

    All fields are profiled in one scan by computing value frequencies and then aggregating them.
    """
    value_types = {"text": STRING, "flag": BOOLEAN, "whole": LONG, "real": DOUBLE}

    def build_field_struct(field: str) -> Column:
        values = [
            (
                col(field) if dtype == ORDER_FIELDS[field] else lit(None).cast(dtype)
            ).alias(name)
            for name, dtype in value_types.items()
        ]
        return struct(lit(field).alias("field_name"), *values)

    unpivoted = events.withColumn(
        "arrival_month", month_start(col("arrived_at"))
    ).select("arrival_month", inline(array(*map(build_field_struct, ORDER_FIELDS))))
    has_value = reduce(or_, [col(name).isNotNull() for name in value_types])
    numeric_value = coalesce(col("real"), col("whole").cast("double"))
    return (
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .groupBy("arrival_month", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(has_value, 0).otherwise(col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def reconcile_store_with_feed(store: DataFrame, events: DataFrame) -> DataFrame:
    """Return orders that differ between the store and feed, up to the store's high-water mark."""

    def select_for_comparison(df: DataFrame, source: str) -> DataFrame:
        total = money_as_decimal(col("total_amount")).alias("total")
        return df.select(
            "order_id",
            col("sequence_number").alias(f"{source}_sequence"),
            struct("customer_id", "quantity", total).alias(source),
        )

    consumed = events.filter(
        col("sequence_number") <= store.agg(F.max("sequence_number")).scalar()
    )
    feed = latest_per_key(
        consumed.dropna(subset="order_id"), ["order_id"], ["sequence_number"]
    )
    store_sequence = col("store_sequence")
    feed_sequence = col("feed_sequence")
    status = (
        when(store_sequence.isNull(), "missing_in_store")
        .when(feed_sequence.isNull(), "missing_in_feed")
        .when(store_sequence < feed_sequence, "store_behind")
        .when(store_sequence > feed_sequence, "store_ahead")
        .when(col("store") != col("feed"), "values_differ")
    )
    return (
        select_for_comparison(store, "store")
        .join(select_for_comparison(feed, "feed"), "order_id", "full")
        .select(
            "order_id",
            status.alias("status"),
            store_sequence,
            feed_sequence,
            col("store.total").alias("store_total"),
            col("feed.total").alias("feed_total"),
        )
        .filter(col("status").isNotNull())
    )
