"""Customer queries: profile history, segmentation and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import clusters, repeat_purchase
from orderloom.operators import customers, sketches
from orderloom.queries.inputs import read_orders
from orderloom.session import scratch_folder
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import VersionedTable


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each customer's age, location and tier."""
    return customers.profile_history(
        read_table(spark, data_dir, "customer_store"),
        read_table(spark, data_dir, "profile_writes"),
    )


def loyalty_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by the customer's loyalty tier at order time."""
    return customers.loyalty_tier_revenue(
        read_orders(spark, data_dir),
        read_table(spark, data_dir, "customer_store"),
        read_table(spark, data_dir, "profile_writes"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each weekly cohort of new customers."""
    return customers.cohort_retention(read_orders(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_value_scores(read_orders(spark, data_dir))


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week and month from stored daily sketches."""
    table = VersionedTable(spark, scratch_folder(spark, "customer-sketches"))
    table.replace(sketches.daily_customer_sketches(read_orders(spark, data_dir)))
    return sketches.unique_customers(table.read())


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by purchasing patterns."""
    return clusters.customer_clusters(read_orders(spark, data_dir))


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each customer's four-week repeat purchase probability and the actual outcome."""
    return repeat_purchase.repeat_purchase(read_orders(spark, data_dir), as_of)
