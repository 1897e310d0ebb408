"""Readers and writers for the data lake's text zones: date-partitioned JSON and the quarantine."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    from_json,
    input_file_name,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    try_to_timestamp,
)

from orderloom.functions.json_text import encode_payload
from orderloom.schemas import INT, LONG, STRING, struct_of
from orderloom.session import use_utc
from orderloom.sources.files import SharedPath, append_once, read_folder
from orderloom.sources.streams import read_file_stream

DATE_PARTITION_COLUMNS = ["year", "month", "day"]

_LINE_SCHEMA = struct_of(value=STRING)
_PATH_DATE_PATTERN = r"\A(?:.*/)?(?:year=)?(\d{4}/(?:month=)?\d\d/(?:day=)?\d\d)/"
_QUARANTINE_METADATA_SCHEMA = struct_of(
    file_path=STRING, line_no=LONG, element_no=INT, reason=STRING
)


def _as_lines(df: DataFrame) -> DataFrame:
    return df.select(
        input_file_name().alias("file_path"), col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under ``folder`` as ``file_path`` and ``line_text`` rows."""
    use_utc(spark)
    return _as_lines(
        read_folder(spark, folder, _LINE_SCHEMA, "text", recursiveFileLookup=True)
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines like ``read_lines``, reading each file once regardless of modification time.

    A backlog is processed in micro-batches of bounded size.
    """
    options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
    return _as_lines(read_file_stream(spark, folder, _LINE_SCHEMA, "text", **options))


def folder_day(file_path: Column) -> Column:
    """Extract a path's last date in ``2024/10/01`` or ``year=2024/month=10/day=01`` format."""
    digits = regexp_replace(regexp_extract(file_path, _PATH_DATE_PATTERN, 1), r"\D", "")
    return try_to_timestamp(digits, lit("yyyyMMdd")).cast("date")


def list_date_partitions(spark: SparkSession, zone: str) -> dict[date, str]:
    """Return the date partition paths directly under ``zone``, keyed by date."""
    root = SharedPath(spark, zone)
    base_uri = root.uri()
    return {
        date.fromisoformat(re.sub(r"\D", "", path)): f"{base_uri}/{path}"
        for path in root.entries(len(DATE_PARTITION_COLUMNS))
        if re.fullmatch(_PATH_DATE_PATTERN, f"{path}/")
    }


def date_partition_values(day: Column) -> dict[str, Column]:
    """Derive the zero-padded ``DATE_PARTITION_COLUMNS`` from a date."""
    return {
        name: date_format(day, pattern)
        for name, pattern in zip(
            DATE_PARTITION_COLUMNS, ("yyyy", "MM", "dd"), strict=True
        )
    }


def append_lines(lines: DataFrame, folder: str, name: str) -> None:
    """Append each ``line_text`` to its ``folder_day`` partition, exactly once per ``name``."""
    df = lines.withColumns(date_partition_values(col("folder_day"))).select(
        *DATE_PARTITION_COLUMNS, "line_text"
    )
    writer = (
        df.hint("rebalance", *DATE_PARTITION_COLUMNS)
        .write.format("text")
        .partitionBy(DATE_PARTITION_COLUMNS)
    )
    append_once(lines.sparkSession, writer, folder, name)


def write_quarantine(corrupt_df: DataFrame, folder: str, name: str) -> None:
    """Append any corrupt records as text, exactly once per ``name``.

    Each line contains JSON metadata (source location and reason), a tab and the raw record text.
    """
    if corrupt_df.isEmpty():
        return
    metadata = struct(
        *[
            field
            for field in _QUARANTINE_METADATA_SCHEMA.names
            if field in corrupt_df.columns
        ]
    )
    lines = corrupt_df.select(concat_ws("\t", encode_payload(metadata), "record_text"))
    append_once(
        corrupt_df.sparkSession,
        lines.hint("rebalance").write.format("text"),
        folder,
        name,
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read quarantined records with their source location and rejection reason."""
    parts = split("value", "\t", 2)
    lines = read_folder(spark, folder, _LINE_SCHEMA, "text", lineSep="\n")
    return lines.select(
        from_json(parts[0], _QUARANTINE_METADATA_SCHEMA).alias("note"),
        parts[1].alias("record_text"),
    ).select("note.*", "record_text")
