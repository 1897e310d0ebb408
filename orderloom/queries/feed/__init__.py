"""Queries for publishing and cleaning the order feed and monitoring its data quality."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, size

from orderloom.operators import audits, quality, sketches
from orderloom.plans.keyed_tables import CustomerTable
from orderloom.plans.publish import publish_orders
from orderloom.queries.inputs import read_orders
from orderloom.schemas import MESSAGE_SCHEMA, MONEY, STRING, struct_of
from orderloom.session import scratch_folder
from orderloom.sources.files import read_folder
from orderloom.sources.streams import write_order_stream
from orderloom.sources.tables import read_table


def order_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order feed and return the messages with amounts parsed from their payloads."""
    output_dir = scratch_folder(spark, "publish")
    publish_orders(
        read_table(spark, data_dir, "order_events"),
        partial(write_order_stream, sink=f"{output_dir}/messages"),
        CustomerTable(spark, f"{output_dir}/customers"),
    )
    payload_schema = struct_of(
        order_id=STRING, subtotal=MONEY, discount_amount=MONEY, total_amount=MONEY
    )
    return (
        read_folder(spark, f"{output_dir}/messages", MESSAGE_SCHEMA)
        .withColumn("order", from_json("payload", payload_schema))
        .select("sequence_number", "partition_key", "payload", "order.*")
        .withColumn("field_count", size(json_object_keys("payload")))
    )


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders by order ID and report the original row count for each."""
    output_cols = [
        "order_id",
        "sequence_number",
        "customer_id",
        "order_date",
        "quantity",
        "total_amount",
    ]
    events = read_table(spark, data_dir, "order_events").select(*output_cols, "price")
    return quality.dedup_orders(events).drop("price")


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail validation, with their rejection reasons."""
    return quality.rejected_orders(read_table(spark, data_dir, "order_events"))


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's arrivals by lateness in days."""
    return audits.order_lateness(read_table(spark, data_dir, "order_events"))


def stream_batch_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rows that cause mismatches between streaming and batch results."""
    return audits.find_stream_batch_mismatches(
        read_table(spark, data_dir, "order_events")
    )


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with inconsistent amounts."""
    return audits.audit_prices(read_orders(spark, data_dir))


def order_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every order field by month to detect drift in the source data."""
    return audits.profile_order_fields(read_table(spark, data_dir, "order_events"))


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot partition keys: customers with at least 1% of a week's traffic."""
    return sketches.hot_partition_keys(read_table(spark, data_dir, "order_events"))
