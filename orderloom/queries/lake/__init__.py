"""Queries for reading, auditing and maintaining the data lake's raw zone."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.quality import quality_counts
from orderloom.operators.raw_records import parse_records, split_corrupt
from orderloom.plans.batch_etl import BatchOutput
from orderloom.plans.compaction import compact_zone, zone_inventory
from orderloom.plans.crawl import load_objects
from orderloom.queries.inputs import JOB_NAME
from orderloom.session import scratch_folder, repartition_if_small, utc_now
from orderloom.sources.lake import read_quarantine, write_quarantine
from orderloom.sources.tables import read_table


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(
        repartition_if_small(
            read_table(spark, data_dir, "raw_order_lines").drop("landed_at")
        )
    )


def raw_order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw zone's parseable records, typed but not validated or deduplicated."""
    parsed_df, _ = split_corrupt(_read_raw_records(spark, data_dir))
    return parsed_df


def corrupt_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw zone's corrupt records and return the quarantined rows."""
    _, corrupt_df = split_corrupt(_read_raw_records(spark, data_dir))
    quarantine_dir = scratch_folder(spark, "quarantine")
    write_quarantine(corrupt_df, quarantine_dir, uuid.uuid4().hex)
    return read_quarantine(spark, quarantine_dir)


def batch_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one run's data quality counts for all raw records and return the metrics log."""
    started_at = utc_now()
    output = BatchOutput(spark, scratch_folder(spark, "run"))
    counts = quality_counts(_read_raw_records(spark, data_dir))
    output.append_run_metrics(counts, uuid.uuid4().hex, JOB_NAME, started_at, utc_now())
    return output.run_metrics()


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file, line and byte counts for each day in the raw zone."""
    return zone_inventory(read_table(spark, data_dir, "raw_order_lines"))


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone and return file and record counts per day."""
    lines = read_table(spark, data_dir, "raw_order_lines")
    return compact_zone(lines, scratch_folder(spark, "compacted"))


def catalog_schema_update(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (date(2024, 10, 10), date(2024, 12, 1)),
    fields: Sequence[str] = (
        "referral_source",
        "till_code",
        "gift_wrap",
        "delivery_slot",
    ),
) -> DataFrame:
    """Count non-null values of ``fields`` per day in a catalog table with an evolving schema.

    Records that landed before each of ``load_dates`` are loaded incrementally, followed by the rest.
    """
    pending_df = read_table(spark, data_dir, "raw_order_lines")
    zone = scratch_folder(spark, "loads")
    database = f"lake_{uuid.uuid4().hex}"
    for load_date in load_dates:
        has_landed = col("landed_at") < timestamp_literal(load_date)
        load_objects(
            repartition_if_small(pending_df.filter(has_landed)),
            str(load_date),
            zone,
            database,
            "raw_orders",
        )
        pending_df = pending_df.filter(~has_landed)
    load_objects(repartition_if_small(pending_df), "rest", zone, database, "raw_orders")

    table = spark.table(f"{database}.raw_orders")

    def count_non_null(name: str) -> Column:
        return count(table[name] if name in table.columns else lit(None)).alias(
            f"with_{name}"
        )

    counts = [count("*").alias("record_count"), *map(count_non_null, fields)]
    return table.groupBy("folder_day").agg(*counts)
