"""Upserts, lookups and checks for the keyed order and customer tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.operators import audits, keyed
from orderloom.plans.keyed_tables import CustomerTable, OrderTable
from orderloom.session import materialize, scratch_folder
from orderloom.sources.tables import read_table


def _build_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.upsert_orders(
        read_table(spark, data_dir, "order_store"),
        read_table(spark, data_dir, "order_events"),
    )


def _build_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed.upsert_customers(
        read_table(spark, data_dir, "customer_store"),
        read_table(spark, data_dir, "profile_writes"),
    )


def _read_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests").filter(
        col("request_kind") == kind
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order feed into a stored copy of the order table and return the result."""
    table = OrderTable(spark, scratch_folder(spark, "orders"))
    table.start_from(read_table(spark, data_dir, "order_store"))
    table.merge(read_table(spark, data_dir, "order_events"))
    return table.read()


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert profile writes into a stored copy of the customer table and return the result."""
    table = CustomerTable(spark, scratch_folder(spark, "customers"))
    table.start_from(read_table(spark, data_dir, "customer_store"))
    table.merge(read_table(spark, data_dir, "profile_writes"))
    return table.profiles()


def profiles_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table from orders, with each order overwriting its customer's profile."""
    table = CustomerTable(spark, scratch_folder(spark, "customers"))
    table.merge(keyed.customer_profiles(read_table(spark, data_dir, "order_events")))
    return table.profiles()


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve point lookups by order ID against the order store."""
    store = read_table(spark, data_dir, "order_store")
    return keyed.resolve_lookup_requests(
        _read_requests(spark, data_dir, "order"), store, "order_id"
    )


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve point lookups by customer ID after applying all profile writes."""
    table = _build_customer_table(spark, data_dir)
    return keyed.resolve_lookup_requests(
        _read_requests(spark, data_dir, "customer"), table, "customer_id"
    )


def orders_for_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current orders for the requested customers."""
    customer_keys = _read_requests(spark, data_dir, "customer_orders").select(
        "lookup_key"
    )
    return keyed.orders_for_customers(
        _build_order_table(spark, data_dir), customer_keys
    )


def keyed_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and one sample record for each keyed table."""
    orders, customers = (
        materialize(build(spark, data_dir))
        for build in (_build_order_table, _build_customer_table)
    )
    order_summary = keyed.summarize_table(orders, "orders", "order_id")
    return order_summary.union(
        keyed.summarize_table(customers, "customers", "customer_id")
    )


def keyed_tables_restore(
    spark: SparkSession,
    data_dir: str,
    restore_point: date | datetime = date(2024, 12, 1),
    target: str | None = None,
) -> DataFrame:
    """Restore both tables to ``restore_point`` in ``target`` and report removed or changed rows."""
    target = target or scratch_folder(spark, "restored")
    diffs = []
    for name, table_cls, version_col, source_tables in (
        ("orders", OrderTable, "sequence_number", ("order_store", "order_events")),
        ("customers", CustomerTable, "write_id", ("customer_store", "profile_writes")),
    ):
        snapshot, writes = (
            read_table(spark, data_dir, table) for table in source_tables
        )
        current = table_cls(spark, scratch_folder(spark, name))
        restored = table_cls(spark, f"{target}/{name}")
        current.start_from(snapshot)
        current.merge(writes)
        restored.restore(snapshot, writes, restore_point)
        diff_df = keyed.changes_on_restore(
            current.read(), restored.read(), *current.keys, version_col
        )
        diffs.append(diff_df.select(lit(name).alias("table_name"), "*"))
    return DataFrame.union(*diffs)


def store_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the store and the feed due to lost or unexpected writes."""
    return audits.reconcile_store_with_feed(
        read_table(spark, data_dir, "order_store"),
        read_table(spark, data_dir, "order_events"),
    )
