"""Decode and enrich records from the order stream.

The streaming path does not validate or deduplicate orders. A record fails only if it cannot be
decoded, or if its age or total is present but not numeric. Decoding and enrichment are stateless
and support both static and streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    make_date,
    map_filter,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import VariantType

from orderloom.functions import json_text, labels
from orderloom.functions.dates import format_iso_timestamp, stream_time_features
from orderloom.functions.evaluation import with_once
from orderloom.operators.keyed import has_key, cast_money_to_decimal
from orderloom.schemas import INPUT_TABLES, ORDER_FIELDS, STRING

# Fields that the streaming path adds to each order.
STREAM_FIELDS = """
    processed_timestamp sequence_number partition_key customer_segment order_year order_month
    order_day order_hour order_weekday is_weekend is_high_value order_size
""".split()

# Identifies the source batch of a landed record.
LINEAGE_FIELD = "_batch_id"

# Preserves a landed record's payload fields whose names collide with the added fields.
DISPLACED_FIELD = "_displaced"

RECORDS_PER_ARRAY = 100

# VariantType distinguishes missing fields from nulls, and strings from numbers.
_INSPECTED_FIELDS = {
    "order_id": VariantType(),
    "customer_age": VariantType(),
    "total_amount": VariantType(),
    "order_date": STRING,
}


@cache
def _decode_error() -> Column:
    """Return a record's first decoding error, or null if there is none."""
    error = when(col("record_no").isNull(), None)
    for name in ("data", "sequence_number", "partition_key"):
        error = error.when(col(name).isNull(), f"record has no {name}")
    utf8_error = when(json_text.is_base64(col("data")), "payload is not UTF-8")
    error = error.when(
        col("payload").isNull(), utf8_error.otherwise("data is not Base64")
    )
    error = error.when(col("fields").isNull(), "payload is not a JSON object")
    for name in ("customer_age", "total_amount"):
        is_number = json_text.is_json_number(col("fields")[name])
        error = error.when(~is_number, f"{name} is not a number")
    return error


def decode_records(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with its decoded ``payload`` and ``error``.

    An empty batch produces a row with a null ``record_no`` so that it can still be reported.
    """
    records = batches.select(
        "batch_id",
        "delivered_at",
        posexplode_outer("records").alias("position", "record"),
    ).select(
        "batch_id", "delivered_at", (col("position") + 1).alias("record_no"), "record.*"
    )
    payload = col("payload")
    fields = col("fields")
    has_text_id = json_text.is_json_string(fields["order_id"])
    order_id = when(has_text_id, fields["order_id"].cast("string")).otherwise(
        json_text.object_fields(payload)["order_id"]
    )
    return (
        records.withColumn("payload", json_text.decode_payload(col("data")))
        .transform(
            with_once, "fields", json_text.parse_object(payload, _INSPECTED_FIELDS)
        )
        .select(
            *records.columns,
            payload,
            _decode_error().alias("error"),
            order_id.alias("order_id"),
            has_text_id.alias("has_text_id"),
            fields["customer_age"].try_cast("double").alias("customer_age"),
            fields["total_amount"].try_cast("double").alias("total_amount"),
            fields["order_date"].alias("order_date"),
        )
        # The encoded data is only needed for failed records.
        .withColumn("data", when(col("error").isNotNull(), col("data")))
    )


def _is_valid_record() -> Column:
    return col("record_no").isNotNull() & col("error").isNull()


def _item_identifier() -> Column:
    return coalesce("sequence_number", lit("unknown")).alias("item_identifier")


@cache
def _derived_fields() -> dict[str, Column]:
    total = col("total_amount")
    processing_time = col("delivered_at")
    return {
        "processed_timestamp": processing_time,
        "customer_segment": labels.customer_segment(col("customer_age"), "stream"),
        "order_size": labels.order_size(total),
        "is_high_value": labels.is_high_value(total, "stream"),
        **stream_time_features(col("order_date"), processing_time),
    }


def enrich_records(decoded: DataFrame) -> DataFrame:
    """Return valid records with ``STREAM_FIELDS``, using ``delivered_at`` as processing time."""
    return decoded.filter(_is_valid_record()).withColumns(_derived_fields())


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return failed records with their error and retry identifier."""
    return decoded.filter(col("error").isNotNull()).select(
        "batch_id",
        "record_no",
        _item_identifier(),
        "partition_key",
        "data",
        col("delivered_at").alias("failed_at"),
        "error",
    )


def retry_list(failed: DataFrame) -> DataFrame:
    """Aggregate dead letters by item identifier, with the failure count and latest error."""
    return failed.groupBy("item_identifier").agg(
        count("*").alias("failures"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        max_by("error", struct("batch_id", "record_no")).alias("last_error"),
    )


def batch_report(decoded: DataFrame) -> DataFrame:
    """Report counts, status and retry items per batch. Status is 500 if no record is valid."""
    processed_count = count_if(_is_valid_record())
    failure = when(col("error").isNotNull(), struct("record_no", _item_identifier()))
    return decoded.groupBy("batch_id").agg(
        processed_count.alias("processed_records"),
        count("error").alias("failed_records"),
        count("record_no").alias("total_records"),
        when(processed_count > 0, 200).otherwise(500).alias("status_code"),
        F.max("delivered_at").alias("reported_at"),
        sort_array(collect_list(failure))["item_identifier"].alias("retry_items"),
    )


def health_metric_points(reports: DataFrame, stack: str) -> DataFrame:
    """Convert ``batch_report`` rows to metric points for the standard panels and alarms."""

    def make_point(
        namespace: str, name: str, value: Column, **dimensions: str
    ) -> Column:
        entries = [
            struct(lit(dim_name).alias("dim_name"), lit(dim_value).alias("dim_value"))
            for dim_name, dim_value in {"stack": stack, **dimensions}.items()
        ]
        fields = [lit(namespace), lit(name), array(entries), col("reported_at"), value]
        return struct(fields).cast(INPUT_TABLES["metric_points"])

    points = array(
        make_point("functions", "calls", lit(1), function="processor"),
        make_point(
            "functions", "failures", col("status_code") != 200, function="processor"
        ),
        make_point("stream", "records_in", col("total_records")),
        make_point("stream", "records_failed", col("failed_records")),
    )
    return reports.select(inline(points))


def keyed_orders(enriched: DataFrame) -> DataFrame:
    """Convert records whose order id is a non-empty string to the keyed order table schema.

    Unknown fields are stored in ``other_fields``. If any value does not match its column type,
    the entire payload is stored there.
    """
    order = col("order")
    known_fields = [*ORDER_FIELDS, *STREAM_FIELDS]
    other_fields = map_filter(
        json_text.object_fields(col("payload")),
        lambda name, _: order[json_text.CORRUPT_RECORD_COLUMN].isNotNull()
        | ~name.isin(known_fields),
    )
    return cast_money_to_decimal(
        enriched.filter(col("has_text_id") & has_key("order_id"))
        .withColumn("order", json_text.parse_order(col("payload")))
        .select(
            *[order[name].alias(name) for name in ORDER_FIELDS],
            other_fields.alias("other_fields"),
            *STREAM_FIELDS,
            "batch_id",
            "record_no",
        )
    )


@cache
def _landing_line(include_lineage: bool) -> Column:
    added_fields = {name: col(name) for name in STREAM_FIELDS}
    added_fields["processed_timestamp"] = format_iso_timestamp(
        col("processed_timestamp")
    )
    if include_lineage:
        added_fields[LINEAGE_FIELD] = col("batch_id")
    return json_text.with_fields(col("payload"), added_fields, keep_in=DISPLACED_FIELD)


def landing_lines(enriched: DataFrame, include_lineage: bool = True) -> DataFrame:
    """Serialize each record's payload and stream fields as a JSON line, with its ``folder_day``.

    All payload values are preserved. ``include_lineage`` adds ``LINEAGE_FIELD`` to each line.
    """
    return enriched.select(
        make_date("order_year", "order_month", "order_day").alias("folder_day"),
        "batch_id",
        "record_no",
        _landing_line(include_lineage).alias("line_text"),
    )


def landing_arrays(lines: DataFrame) -> DataFrame:
    """Group ``landing_lines`` output by batch and day into JSON arrays of bounded length."""
    chunk = ceil(col("record_no") / RECORDS_PER_ARRAY).alias("chunk")
    elements = sort_array(collect_list(struct("record_no", "line_text")))["line_text"]
    json_array = concat(lit("["), array_join(elements, ","), lit("]"))
    return lines.groupBy("batch_id", "folder_day", chunk).agg(
        json_array.alias("line_text")
    )
