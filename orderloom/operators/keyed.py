"""Upserts and lookups for the keyed order and customer tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from orderloom.functions.dates import format_iso_timestamp
from orderloom.functions.draws import draw_choice
from orderloom.functions.json_text import encode_payload
from orderloom.functions.labels import placeholder_email
from orderloom.functions.money import money_as_decimal
from orderloom.operators.joins import lookup_join, salted_join
from orderloom.operators.latest import latest_per_key
from orderloom.schemas import INPUT_TABLES, MONEY_FIELDS, PROFILE_FIELDS
from orderloom.session import materialize

# Loyalty tiers, from lowest to highest.
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")


def has_key(name: str) -> Column:
    """Check that the key column is neither null nor empty, as keyed tables require."""
    return col(name) != ""


def cast_money_to_decimal(orders: DataFrame) -> DataFrame:
    """Cast the four monetary columns to the keyed table's decimal type."""
    return orders.withColumns(
        {name: money_as_decimal(col(name)) for name in MONEY_FIELDS}
    )


def order_changes(events: DataFrame) -> DataFrame:
    """Convert feed events to the keyed order table schema. Only the key is validated."""
    valid_events = cast_money_to_decimal(events.filter(has_key("order_id")))
    return valid_events.select(INPUT_TABLES["order_store"].names)


def customer_changes(writes: DataFrame) -> DataFrame:
    """Convert profile writes to the keyed customer table schema."""
    return writes.filter(has_key("customer_id")).select(*PROFILE_FIELDS, "write_id")


def initial_customers(profiles: DataFrame) -> DataFrame:
    """Give the initial profiles a null ``write_id`` so that any write supersedes them."""
    return profiles.select(*PROFILE_FIELDS, lit(None).cast("long").alias("write_id"))


def upsert_orders(current: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert events, keeping each order's highest sequence number. Incoming events win ties."""
    versions = current.withColumn("_is_new", lit(False)).unionByName(
        order_changes(events).withColumn("_is_new", lit(True))
    )
    return latest_per_key(versions, ["order_id"], ["sequence_number", "_is_new"]).drop(
        "_is_new"
    )


def upsert_customers(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Upsert profile writes. The write with the highest ID replaces the entire profile."""
    versions = initial_customers(current).unionByName(customer_changes(writes))
    return latest_per_key(versions, ["customer_id"], ["write_id"]).drop("write_id")


def customer_profiles(events: DataFrame, seed: int = 0) -> DataFrame:
    """Derive a customer profile write from each order event.

    Orders have no loyalty tier, so one is sampled deterministically using the sequence number.
    ``total_purchases`` is set to 0 because ``streaming.live_sales`` counts purchases.
    """
    arrived_at_iso = format_iso_timestamp(col("arrived_at"))
    tier = draw_choice(col("sequence_number"), seed, "loyalty_tier", LOYALTY_TIERS)
    return events.select(
        col("sequence_number").alias("write_id"),
        col("arrived_at").alias("written_at"),
        "customer_id",
        col("customer_age").try_cast("int").alias("age"),
        col("customer_location").alias("location"),
        arrived_at_iso.alias("created_date"),
        tier.alias("loyalty_tier"),
        placeholder_email(col("customer_id")).alias("email"),
        lit(0).alias("total_purchases"),
        arrived_at_iso.alias("last_purchase_date"),
    )


def lookup(table: DataFrame, key: str, values: Collection[str]) -> DataFrame:
    """Look up a small set of keys. The filter is pushed down to files sorted by key."""
    return table.filter(col(key).isin(list(values)))


def resolve_lookup_requests(
    requests: DataFrame, table: DataFrame, key: str
) -> DataFrame:
    """Return the row whose ``key`` matches each request's ``lookup_key``, or nulls if not found."""
    items = table.select(col(key).alias("lookup_key"), *table.columns)
    lookups = requests.select("request_id", "lookup_key")
    joined = salted_join(lookups, items, ["lookup_key"], "left", col("request_id"))
    return joined.select(
        *lookups.columns, col(key).isNotNull().alias("is_found"), *table.columns
    )


def orders_for_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all orders for a single-column DataFrame of customer IDs, ignoring duplicate IDs."""
    customer_ids = customers.toDF("customer_id").distinct()
    matched = lookup_join(
        orders, customer_ids, ["customer_id"], "left_semi", col("order_id")
    )
    return matched.select(orders.columns)


def resolve_read_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the request count and full order rows for each distinct order or customer lookup.

    An unmatched request produces one row with null order columns.
    """
    join_keys = ["request_kind", "lookup_key"]
    key_by_kind = {"order": "order_id", "customer_orders": "customer_id"}
    order_reads = requests.filter(col("request_kind").isin(*key_by_kind))
    lookups = materialize(
        order_reads.groupBy(join_keys).agg(F.count("*").alias("request_count"))
    )
    index_entries = map_from_arrays(
        lit(list(key_by_kind)), array(*key_by_kind.values())
    )
    index = orders.select(explode(index_entries).alias(*join_keys), "*")
    matched = lookup_join(index, lookups, join_keys, "inner", col("order_id"))
    unmatched = lookups.join(index.select(join_keys).distinct(), join_keys, "left_anti")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def changes_on_restore(
    current: DataFrame, restored: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the items in ``current`` that are missing or have different values in ``restored``."""
    fields = sorted(set(current.columns) - {key, version_col})
    current_items, restored_items = (
        table.select(
            col(key).alias("item_key"), struct(version_col, *fields).alias(name)
        )
        for name, table in (("now", current), ("then", restored))
    )
    exists_in_restored = col("then").isNotNull()
    changed_fields = [
        when(~col("now")[f].eqNullSafe(col("then")[f]), f) for f in fields
    ]
    changes = current_items.join(restored_items, "item_key", "left").select(
        "item_key",
        when(exists_in_restored, "reverted").otherwise("removed").alias("change_kind"),
        when(exists_in_restored, concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
        col("now")[version_col].alias("current_version"),
        col("then")[version_col].alias("restored_version"),
    )
    return changes.filter(~col("changed_fields").eqNullSafe(""))


def table_count(table: DataFrame) -> DataFrame:
    """Return the item count as a single-row DataFrame."""
    return table.agg(F.count("*").alias("item_count"))


def sample_rows(table: DataFrame, key: str, count: int = 1) -> DataFrame:
    """Return the rows with the lowest keys as a deterministic sample."""
    return lookup(
        table, key, [row[key] for row in table.select(key).orderBy(key).take(count)]
    )


def summarize_table(table: DataFrame, name: str, key: str) -> DataFrame:
    """Return one row with the table's item count and its lowest-key item as JSON."""
    item = struct(
        col(key).alias("sample_key"),
        encode_payload(struct(table.columns)).alias("sample_item"),
    )
    sample = sample_rows(table, key).select(item).scalar()
    summary = table_count(table).withColumn("sample", sample)
    return summary.select(lit(name).alias("table_name"), "item_count", "sample.*")
