"""Small-file compaction for the raw zone, producing a few files per day."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    floor,
    json_object_keys,
    least,
    octet_length,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.raw_records import split_records
from orderloom.session import materialize, target_parallelism
from orderloom.sources import lake

TARGET_FILE_BYTES = 256 * 1024**2

OBJECTS_PARTITION = "kind=objects"
NON_OBJECTS_PARTITION = "kind=leftovers"


def zone_inventory(lines: DataFrame) -> DataFrame:
    """Count files, lines and bytes per date partition to identify compaction candidates."""
    line_bytes = zeroifnull(octet_length("line_text")) + 1
    return (
        lines.groupBy("file_path")
        .agg(count("*").alias("lines"), F.sum(line_bytes).alias("bytes"))
        .groupBy(lake.folder_day(col("file_path")).alias("folder_day"))
        .agg(
            count("*").alias("file_count"),
            F.sum("lines").alias("line_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_file_bytes"),
        )
    )


def compact_zone(
    lines: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact raw ``lines`` into a new ``folder`` and return per-day output counts.

    JSON objects are written to ``OBJECTS_PARTITION`` as JSON lines, and all other records to
    ``NON_OBJECTS_PARTITION``. Both keep their source date partitions. Each day is split into files
    of about ``file_bytes``, written in parallel and capped at that day's original file count.
    """
    spark = lines.sparkSession
    dated_lines = lines.withColumn("folder_day", lake.folder_day(col("file_path")))
    target_files = floor(col("total_bytes") / file_bytes) + 1
    file_counts = materialize(
        zone_inventory(lines).select(
            "folder_day",
            col("file_count").alias("files_before"),
            least("file_count", target_files).alias("files"),
        )
    )
    num_partitions = max(
        target_parallelism(spark),
        file_counts.agg(F.sum(col("files") - 1)).first()[0] or 0,
    )

    # There is one row per calendar day, so ``file_counts`` is safe to broadcast.
    file_bucket = pmod(xxhash64("file_path", "line_text"), col("files"))
    joined = dated_lines.join(broadcast(file_counts), "folder_day", "left")
    records = split_records(
        joined.repartition(num_partitions, "folder_day", file_bucket).select(
            "folder_day", "line_text"
        )
    )
    partition_cols = {
        "kind": when(col("reason").isNull(), "objects").otherwise("leftovers"),
        **lake.date_partition_values(col("folder_day")),
    }
    output = records.withColumns(partition_cols).select(*partition_cols, "record_text")
    output.write.partitionBy(*partition_cols).text(folder)
    return _count_written(file_counts.drop("files"), folder)


def _count_written(file_counts: DataFrame, folder: str) -> DataFrame:
    def read_grouped_by_day(partition: str) -> GroupedData:
        written = lake.read_lines(file_counts.sparkSession, f"{folder}/{partition}")
        return written.groupBy(lake.folder_day(col("file_path")).alias("folder_day"))

    object_counts = read_grouped_by_day(OBJECTS_PARTITION).agg(
        count("*").alias("object_count"),
        F.sum(size(json_object_keys("line_text"))).alias("field_count"),
        count_distinct("file_path").alias("files_after"),
    )
    non_object_counts = read_grouped_by_day(NON_OBJECTS_PARTITION).agg(
        count("*").alias("leftover_count")
    )
    return (
        file_counts.join(object_counts, "folder_day", "left")
        .join(non_object_counts, "folder_day", "left")
        .select(
            *file_counts.columns,
            "object_count",
            "field_count",
            "leftover_count",
            "files_after",
        )
        .fillna(0)
    )
