"""Queries that run streaming jobs until they have consumed an entire input table."""

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_date

from orderloom.functions.dates import timestamp_literal
from orderloom.operators import metrics, stream_records
from orderloom.plans.batch_etl import BatchJob
from orderloom.plans.crawl import crawl_zone
from orderloom.plans.sql_export import export_zone_sql
from orderloom.queries.inputs import JOB_NAME
from orderloom.session import scratch_folder
from orderloom.sources.files import read_folder
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming.audit import count_landed_records
from orderloom.streaming.live_sales import CustomerTotals, HourlySales, LiveAggregate
from orderloom.streaming.order_job import (
    SINKS,
    OrderSinks,
    read_orders,
    start_order_job,
)
from orderloom.streaming.replays import start_deduplication
from orderloom.streaming.runner import start_appending

_RECORD_COLUMNS = ["sequence_number", "partition_key", "processed_timestamp"]
_FEATURE_COLUMNS = (
    "customer_segment order_size is_high_value order_year order_month order_day".split()
)

RECORDS_BY_DAY_AND_SEGMENT = """
    SELECT folder_day, customer_segment,
           count(*) AS record_count,
           count(DISTINCT order_id) AS distinct_orders,
           sum(coalesce(CAST(total_amount AS DOUBLE), 0)) AS amount_sum,
           count(quantity) AS with_quantity,
           count(gift_wrap) AS with_gift_wrap
    FROM {table}
    GROUP BY folder_day, customer_segment
"""
_SQL_FIELDS = ["customer_segment", "order_id", "total_amount", "quantity", "gift_wrap"]


def _run_order_job(
    spark: SparkSession, data_dir: str, sinks: Collection[str] = SINKS
) -> OrderSinks:
    output_dir = scratch_folder(spark, "stream")
    batches = stream_table(spark, data_dir, "stream_batches")
    job = start_order_job(
        batches, output_dir, f"{output_dir}/checkpoint", sinks=sinks, lineage=False
    )
    job.awaitTermination()
    return OrderSinks(spark, output_dir, lineage=False)


def stream_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with all sinks and return the keyed order table."""
    orders = _run_order_job(spark, data_dir).orders.read()
    return orders.select(
        "order_id", *_RECORD_COLUMNS, "customer_id", "total_amount", *_FEATURE_COLUMNS
    )


def stream_lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the streaming job writes to each date partition of the lake."""
    return count_landed_records(_run_order_job(spark, data_dir, ["arrays", "lines"]))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter records that the streaming job failed to process."""
    return _run_order_job(spark, data_dir, ["dead_letters"]).dead_letters()


def stream_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record identifiers to retry, with their failure counts."""
    return stream_records.retry_list(stream_dead_letters(spark, data_dir))


def stream_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's processing report for each input batch."""
    return _run_order_job(spark, data_dir, ["reports"]).reports()


def stream_health_metrics(
    spark: SparkSession, data_dir: str, stack: str = "shop"
) -> DataFrame:
    """Return hourly metric series of the streaming job's call, failed call and record counts."""
    points = stream_records.health_metric_points(
        stream_batch_report(spark, data_dir), stack
    )
    return metrics.metric_rollup(points, seconds=3600)


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid records with the streaming pipeline's derived columns."""

    def enrich(batches: DataFrame) -> DataFrame:
        return stream_records.enrich_records(
            stream_records.decode_records(batches)
        ).select(
            *["batch_id", "record_no", *_RECORD_COLUMNS, "order_id", "total_amount"],
            *[*_FEATURE_COLUMNS, "order_hour", "order_weekday", "is_weekend"],
        )

    output_dir = scratch_folder(spark, "stream")
    batches = stream_table(spark, data_dir, "stream_batches")
    query = start_appending(
        batches, enrich, f"{output_dir}/enriched", f"{output_dir}/checkpoint"
    )
    query.awaitTermination()
    return read_folder(spark, f"{output_dir}/enriched", enrich(batches).schema)


def stream_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the streaming job's output files and return the daily sales summary."""
    raw_zone = _run_order_job(spark, data_dir, ["arrays"]).array_zone
    database = f"shop_{uuid.uuid4().hex}"
    output_dir = scratch_folder(spark, "batch")
    job = BatchJob(spark, JOB_NAME, database, raw_zone, output_dir)
    job.run()
    return job.output.read_summary("daily_summary").select(
        make_date("order_year", "order_month", "order_day").alias("order_day"),
        "total_orders",
        "unique_customers",
        "total_revenue",
        "high_value_orders",
    )


def stream_to_sql_job(
    spark: SparkSession, data_dir: str, first_crawl: date = date(2024, 12, 1)
) -> DataFrame:
    """Aggregate records by day and segment with SQL over an incrementally crawled landing zone."""
    output_dir = scratch_folder(spark, "stream")
    database = f"lake_{uuid.uuid4().hex}"
    batches = stream_table(spark, data_dir, "stream_batches")
    zone = OrderSinks(spark, output_dir).line_zone
    table = "landed_orders"

    def write_to_lake(df: DataFrame, checkpoint: str) -> None:
        start_order_job(
            df, output_dir, checkpoint, sinks=["lines"], lineage=False
        ).awaitTermination()

    is_before_cutoff = col("delivered_at") < timestamp_literal(first_crawl)
    write_to_lake(batches.filter(is_before_cutoff), f"{output_dir}/early")
    crawl_zone(spark, zone, database, table)
    write_to_lake(batches.filter(~is_before_cutoff), f"{output_dir}/late")
    sql = RECORDS_BY_DAY_AND_SEGMENT.format(table=f"{database}.{table}")
    results_dir = f"{output_dir}/sql"
    return export_zone_sql(
        spark, sql, zone, results_dir, database, table, _SQL_FIELDS
    ).rows


def live_order_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve lookups by order and by customer against the streaming job's order table."""
    output_dir = scratch_folder(spark, "stream")
    OrderSinks(spark, output_dir).start_from(read_table(spark, data_dir, "order_store"))
    batches = stream_table(spark, data_dir, "stream_batches")
    start_order_job(
        batches, output_dir, f"{output_dir}/checkpoint", sinks=["orders"]
    ).awaitTermination()
    return read_orders(
        output_dir, read_table(spark, data_dir, "lookup_requests")
    ).select(
        *["request_kind", "lookup_key", "request_count", "order_id", "sequence_number"],
        *[
            "customer_id",
            "product_name",
            "order_date",
            "total_amount",
            "processed_timestamp",
        ],
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream by dropping replayed records."""
    output_dir = scratch_folder(spark, "stream")
    events = stream_table(spark, data_dir, "order_events").select(
        "sequence_number",
        "arrived_at",
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
    )
    start_deduplication(
        events, f"{output_dir}/records", f"{output_dir}/checkpoint"
    ).awaitTermination()
    return read_folder(spark, f"{output_dir}/records", events.schema)


def _run_streaming_aggregation(
    spark: SparkSession, data_dir: str, kind: type[LiveAggregate]
) -> DataFrame:
    output_dir = scratch_folder(spark, "stream")
    aggregation = kind(spark, output_dir)
    events = stream_table(spark, data_dir, "order_events")
    aggregation.start(events, f"{output_dir}/checkpoint").awaitTermination()
    return aggregation.read()


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming sales by hour and category for the live dashboard."""
    return _run_streaming_aggregation(spark, data_dir, HourlySales)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running purchase count, total spend and latest purchase."""
    return _run_streaming_aggregation(spark, data_dir, CustomerTotals)
