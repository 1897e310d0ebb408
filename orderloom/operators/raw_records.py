"""Parse raw JSON lines into typed order records.

Spark's JSON reader marks an entire array as corrupt if one element is invalid. This module splits
each line into its elements first and validates them individually.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    posexplode,
    trim,
    when,
)

from orderloom.functions.evaluation import with_once
from orderloom.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    strip_brackets,
    parse_order,
    split_values,
    strip_whitespace,
)


@cache
def _inner_values() -> Column:
    return split_values(col("_inner"))


def split_records(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line_text``, or per element if the line is a JSON array.

    Other columns are passed through. ``element_no`` is 1-based, or 0 for an unsplit line.
    ``reason`` is null if ``record_text`` is a JSON object, otherwise "not_json" or "not_object".
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    line = col("line_text")
    text = col("_text")
    values = col("_values")
    is_array = text.startswith("[") & text.endswith("]")
    empty_array_case = when(is_array & (strip_whitespace(col("_inner")) == ""), array())
    parsed = (
        lines.filter(trim(line) != "")
        .withColumn("_text", strip_whitespace(line))
        .withColumn("_inner", when(is_array, strip_brackets(text)).otherwise(text))
        .withColumn("_values", empty_array_case.otherwise(_inner_values()))
    )
    has_elements = is_array & values.isNotNull()
    records = parsed.select(
        *passthrough_cols,
        has_elements.alias("_has_elements"),
        (has_elements | (array_size(values) == 1)).alias("_is_json"),
        posexplode(when(has_elements, values).otherwise(array(line))).alias(
            "_position", "record_text"
        ),
    )
    is_object = strip_whitespace(col("record_text")).startswith("{")
    reason = when(col("_is_json"), when(~is_object, "not_object")).otherwise("not_json")
    element_no = when(col("_has_elements"), col("_position") + 1).otherwise(0)
    return records.select(
        *passthrough_cols,
        element_no.alias("element_no"),
        reason.alias("reason"),
        "record_text",
    )


def json_objects(lines: DataFrame) -> DataFrame:
    """Return the records that are JSON objects, without validating their fields."""
    return split_records(lines).filter(col("reason").isNull()).drop("reason")


def parse_records(lines: DataFrame) -> DataFrame:
    """Apply ``split_records``, then parse ``sequence_number`` and the typed order fields.

    Objects with a type mismatch in an order field get the reason "mistyped". ``record_text`` is
    retained only for corrupt records.
    """
    records = split_records(lines)
    source_cols = [
        name for name in records.columns if name not in ("reason", "record_text")
    ]
    order = when(col("reason").isNull(), parse_order(col("record_text")))
    reason = coalesce(
        "reason", when(col("_order")[CORRUPT_RECORD_COLUMN].isNotNull(), "mistyped")
    )
    return (
        with_once(records, "_order", order)
        .select(
            *source_cols,
            reason.alias("reason"),
            when(reason.isNotNull(), col("record_text")).alias("record_text"),
            "_order.*",
        )
        .drop(CORRUPT_RECORD_COLUMN)
    )


def split_corrupt(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``parse_records`` output into (well-formed, corrupt), each with its relevant columns."""
    is_well_formed = col("reason").isNull()
    metadata_cols = records.columns[: records.columns.index("record_text") + 1]
    return (
        records.filter(is_well_formed).drop("reason", "record_text"),
        records.filter(~is_well_formed).select(metadata_cols),
    )
