"""Input readers and settings shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.enrich import enrich_orders
from orderloom.operators.quality import current_orders
from orderloom.sources.tables import read_table

JOB_NAME = "orders_etl"
RUN_TIME = datetime(2025, 2, 15, tzinfo=UTC)


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid version of each order in the feed."""
    return current_orders(read_table(spark, data_dir, "order_events"))


def read_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of ``read_orders`` with the batch pipeline's derived columns."""
    return enrich_orders(read_orders(spark, data_dir))
