"""Validation, deduplication and data quality metrics for order rows."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from orderloom.functions.dates import utc_instant
from orderloom.functions.evaluation import with_once
from orderloom.operators.joins import salted_join
from orderloom.operators.latest import latest_per_key, numeric_sort_key
from orderloom.schemas import ORDER_FIELDS, STRING

REQUIRED_FIELDS = ("order_id", "customer_id")
POSITIVE_FIELDS = ("price", "quantity", "total_amount")


@cache
def _value_checks() -> dict[str, Column]:
    """Map each validated field except the date to a predicate that never evaluates to null."""
    not_null = {
        name: col(name).isNotNull() for name in REQUIRED_FIELDS + POSITIVE_FIELDS
    }
    return not_null | {
        name: not_null[name] & (col(name) > 0) for name in POSITIVE_FIELDS
    }


@cache
def has_valid_values() -> Column:
    """Check that both ids are non-null and that price, quantity and total are positive."""
    return reduce(and_, _value_checks().values())


@cache
def is_valid() -> Column:
    """Check that a row from ``with_order_timestamp`` passes all validation rules."""
    return has_valid_values() & col("order_timestamp").isNotNull()


@cache
def _order_timestamp() -> Column:
    return utc_instant(col("order_date"))


def _validation_outcome() -> Column:
    """Return the validation outcome for a row from ``with_order_timestamp``."""
    return (
        when(~has_valid_values(), "filtered")
        .when(col("order_timestamp").isNull(), "bad_timestamp")
        .otherwise("processed")
    )


def _recency_columns(df: DataFrame) -> list[Column]:
    """Return the sort keys that rank an order's duplicates from earliest to latest."""
    sequence = col("sequence_number")
    if df.schema["sequence_number"].dataType != STRING:
        return [sequence]
    # Raw sequence numbers can be duplicated or missing; a hash breaks ties deterministically.
    content_hash = xxhash64(*[name for name in ORDER_FIELDS if name in df.columns])
    return [numeric_sort_key(sequence), content_hash]


def _dedup_priority(df: DataFrame) -> Column:
    """Rank duplicates by validity, then recency. The row with the highest priority is kept."""
    return struct(is_valid(), *_recency_columns(df))


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep rows with valid values. The predicates are pushed down to the file scan."""
    return df.filter(has_valid_values())


def with_order_timestamp(df: DataFrame) -> DataFrame:
    """Add ``order_timestamp``, which is null if ``order_date`` cannot be parsed."""
    return df.withColumn("order_timestamp", _order_timestamp())


def parse_order_timestamp(df: DataFrame) -> DataFrame:
    """Add ``order_timestamp`` and drop rows where it is null."""
    return with_once(df, "order_timestamp", _order_timestamp()).dropna(
        subset="order_timestamp"
    )


def current_orders(df: DataFrame) -> DataFrame:
    """Return the latest valid version of each order. All sales metrics are based on these."""
    return latest_per_key(
        parse_order_timestamp(filter_valid(df)), ["order_id"], _recency_columns(df)
    )


def dedup_orders(df: DataFrame) -> DataFrame:
    """Deduplicate by order id, including invalid orders. All null ids form one group.

    Valid rows take priority over invalid ones. ``copies`` is the row count for each id and
    ``versions`` is the distinct row count.
    """
    value_cols = [name for name in df.columns if name != "order_id"]
    versions = with_order_timestamp(
        df.groupBy(df.columns).agg(count("*").alias("copies"))
    )
    best_row = max_by(
        struct(*value_cols, is_valid().alias("is_valid")), _dedup_priority(df)
    )
    return (
        versions.groupBy("order_id")
        .agg(
            best_row.alias("kept"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
        )
        .select("order_id", "kept.*", "copies", "versions")
    )


def rejected_orders(events: DataFrame) -> DataFrame:
    """Return invalid events with their failed fields and whether the order has a valid version."""
    timestamped = with_order_timestamp(events)
    checks = _value_checks() | {"order_date": col("order_timestamp").isNotNull()}
    failed_fields = concat_ws(
        ",", *[when(~check, name) for name, check in checks.items()]
    )
    rejected = (
        timestamped.filter(~is_valid())
        .withColumns({"failed_fields": failed_fields, "stage": _validation_outcome()})
        .select("sequence_number", "order_id", "failed_fields", "stage")
        .distinct()
    )
    valid_ids = timestamped.filter(is_valid()).select(
        "order_id", lit(True).alias("has_valid_copy")
    )
    joined = salted_join(
        rejected, valid_ids.distinct(), ["order_id"], "left", col("sequence_number")
    )
    return joined.select(*rejected.columns, "has_valid_copy").fillna(
        {"has_valid_copy": False}
    )


def dedup_records(
    records: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate ``parse_records`` output by order id in one shuffle, including invalid orders.

    Corrupt records are retained, with identical ones collapsed into one row. The output contains
    ``columns`` (all by default), the row count in ``copies``, and the validation outcome in
    ``stage``, which is null for corrupt records.
    """
    timestamped = with_order_timestamp(records)
    is_corrupt = col("reason").isNotNull()
    columns = columns or timestamped.columns
    metadata_cols = records.columns[: records.columns.index("record_text") + 1]
    corrupt_key = when(
        is_corrupt, struct([name for name in metadata_cols if name in columns])
    )
    row = struct(*columns, when(~is_corrupt, _validation_outcome()).alias("stage"))
    return (
        timestamped.select(
            when(~is_corrupt, col("order_id")),
            corrupt_key,
            row,
            _dedup_priority(records),
        )
        .toDF("order", "damage", "kept", "preference")
        .groupBy("order", "damage")
        .agg(count("*").alias("copies"), max_by("kept", "preference").alias("kept"))
        .select("kept.*", "copies")
    )


def quality_counts(records: DataFrame) -> DataFrame:
    """Compute ``count_outcomes`` for ``parse_records`` output, shuffling only required columns."""
    required_cols = ["reason", "customer_id", "product_name", "total_amount"]
    return count_outcomes(dedup_records(records, required_cols))


def count_outcomes(deduped: DataFrame) -> DataFrame:
    """Aggregate ``dedup_records`` output into one row of quality metrics, or no rows if empty.

    Each record is counted as corrupt, duplicate, filtered, bad timestamp or processed, so these
    five counts sum to ``raw_records``. Customer, product and revenue metrics cover processed
    records only.
    """
    copies, stage = col("copies"), col("stage")

    def if_processed(value: Column) -> Column:
        return when(stage == "processed", value)

    return deduped.agg(
        F.sum(copies).alias("raw_records"),
        count_if(stage == "processed").alias("processed_records"),
        F.sum(when(stage.isNull(), copies).otherwise(0)).alias("corrupt_records"),
        F.sum(when(stage.isNull(), 0).otherwise(copies - 1)).alias("duplicate_records"),
        count_if(stage == "filtered").alias("filtered_records"),
        count_if(stage == "bad_timestamp").alias("bad_timestamp_records"),
        count_distinct(if_processed(col("customer_id"))).alias("unique_customers"),
        # Wrap in a struct so that a null product name counts as one distinct product.
        count_distinct(if_processed(struct("product_name"))).alias("unique_products"),
        F.sum(if_processed(col("total_amount"))).alias("total_revenue"),
    ).filter(col("raw_records") > 0)
