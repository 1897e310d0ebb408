"""Schema inference for JSON objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    get,
    lit,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    try_element_at,
    when,
)
from pyspark.sql.types import VariantType

from orderloom.functions.json_text import object_fields
from orderloom.session import materialize

_HUGE_INTEGER = "HUGE_INTEGER"

# Maps each Spark variant type to the inferred JSON field type.
_VARIANT_TYPE_MAP = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    _HUGE_INTEGER: "bigint",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "OBJECT": "struct",
    "ARRAY": "array",
}


def _variant_type(value: Column, raw_text: Column) -> Column:
    """Return a variant's type name. ``raw_text`` is needed to detect integers beyond 64 bits."""
    type_name = schema_of_variant(value)
    exceeds_bigint = (
        ((type_name == "DOUBLE") | type_name.endswith(",0)"))
        & (F.abs(value.try_cast("double")) >= 2.0**63)
        & raw_text.rlike(r"\A-?\d+\z")
    )
    return when(exceeds_bigint, _HUGE_INTEGER).otherwise(type_name)


def exceeds_double(long_value: Column) -> Column:
    """Check whether a 64-bit integer loses precision when cast to double."""
    rounded = long_value.cast("double")
    return (rounded >= 2.0**63) | (rounded.try_cast("long") != long_value)


def discover_fields(records: DataFrame) -> DataFrame:
    """Return one row per top-level JSON field in ``record_text``, with its ``folder_day`` range.

    ``data_type`` is the type shared by the field's values, "double" for mixed numeric types and
    "string" otherwise. ``exceeds_bigint`` flags integers outside the bigint range, and
    ``exceeds_double`` flags bigints that lose precision as doubles. ``is_removed`` flags fields
    that are absent from the latest day's records.
    """
    text = col("record_text")
    name = col("field_name")
    long_value = when(
        schema_of_variant("value") == "BIGINT", col("value").try_cast("long")
    )
    type_stats = (
        records.select(
            "folder_day",
            text,
            explode_outer(object_fields(text, VariantType())).alias(
                "field_name", "value"
            ),
        )
        .groupBy(
            name, _variant_type(col("value"), object_fields(text)[name]).alias("type")
        )
        .agg(
            count("*").alias("count"),
            F.min("folder_day").alias("first_day"),
            F.max("folder_day").alias("last_day"),
            bool_or(exceeds_double(long_value)).alias("exceeds_double"),
        )
    )
    type_map = map_from_arrays(
        lit(list(_VARIANT_TYPE_MAP)), lit(list(_VARIANT_TYPE_MAP.values()))
    )
    value_type = try_element_at(type_map, regexp_extract("type", r"\w+", 0))
    distinct_types = sort_array(collect_set(value_type))
    merged_type = (
        when(size(distinct_types) == 1, get(distinct_types, 0))
        .when(distinct_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    fields = materialize(
        type_stats.groupBy(name).agg(
            merged_type.alias("data_type"),
            F.sum("count").alias("present_count"),
            F.sum(when(col("type") == "VOID", col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            bool_or(col("type") == _HUGE_INTEGER).alias("exceeds_bigint"),
            (count_if("exceeds_double") > 0).alias("exceeds_double"),
        )
    )
    # Empty objects produce a row with a null field name, which is used only to find the latest day.
    is_removed = col("last_day") < fields.agg(F.max("last_day")).scalar()
    return fields.withColumn("is_removed", is_removed).dropna(subset="field_name")
