"""Lossless CSV serialization of query results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from orderloom.schemas import STRING

# RFC 4180 quoting, preserving leading and trailing whitespace and embedded newlines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for CSV by renaming duplicate columns and encoding nested values as JSON."""
    names = [name.lower() for name in df.columns]
    columns = []
    for i, field in enumerate(df.schema):
        value = (
            to_json(f"c{i}")
            if isinstance(field.dataType, _NESTED_TYPES)
            else col(f"c{i}")
        )
        is_duplicate = names[i] in names[:i]
        columns.append(
            value.alias(f"{field.name}_{i + 1}" if is_duplicate else field.name)
        )
    return df.toDF(*[f"c{i}" for i in range(len(names))]).select(columns)


def _needs_padding(schema: StructType) -> bool:
    """Return whether the schema is a single nullable column, which needs an empty second column.

    Without padding, a null would be written as a blank line and skipped.
    """
    return len(schema) == 1 and schema[0].nullable


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat ``df`` to a new directory. Nulls become empty fields, empty strings ``""``."""
    if _needs_padding(df.schema):
        df = df.withColumn("", lit(None).cast(STRING))
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` using the original DataFrame's schema."""
    # With the default nullValue (an empty string), quoted empty strings would also be read as null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
    )
    if _needs_padding(schema):
        return reader.csv(
            path, StructType([*schema, StructField("_pad", STRING)])
        ).drop("_pad")
    return reader.csv(path, schema)
