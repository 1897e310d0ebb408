"""File and Kafka sources and sinks for the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    coalesce,
    col,
    get,
    lit,
    replace,
    struct,
)
from pyspark.sql.types import StructType

from orderloom.functions.json_text import encode_payload
from orderloom.operators.latest import latest_per_key
from orderloom.schemas import DELIVERY_SCHEMA, MESSAGE_SCHEMA, ORDER_FIELDS
from orderloom.session import use_utc
from orderloom.sources.files import append_once

# Approximate micro-batch size per core when processing a backlog of files.
_BYTES_PER_CORE = 256 * 1024**2

_MAX_TOPIC_PARTITIONS = 100_000
_SEQUENCE_HEADER = "sequence_number"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read existing and newly arriving files at ``path`` as a stream."""
    use_utc(spark)
    if "maxFilesPerTrigger" not in options:
        max_bytes = _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", max_bytes)
    return spark.readStream.load(path, file_format, schema, **options)


def read_order_stream(
    spark: SparkSession, source: str, source_format: str = "parquet", **options
) -> DataFrame:
    """Read the order stream as deliveries (``DELIVERY_SCHEMA``).

    ``source_format`` is "kafka" for a topic, read from the latest offsets by default; "messages"
    for a directory written by ``write_order_stream``; or the file format of stored deliveries.
    """
    if source_format == "kafka":
        use_utc(spark)
        defaults = {
            "subscribe": source,
            "startingOffsets": "latest",
            "includeHeaders": True,
        }
        options = defaults | options
        return as_deliveries(
            from_topic(spark.readStream.load(format="kafka", **options))
        )
    if source_format == "messages":
        return as_deliveries(read_file_stream(spark, source, MESSAGE_SCHEMA, **options))
    return read_file_stream(spark, source, DELIVERY_SCHEMA, source_format, **options)


def from_topic(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the sequence number header set by ``to_topic``.

    Sequence numbers rank an order's versions even if a customer change moves it to another
    partition. Without the header, the number is derived from the offset, which is ordered only
    within a partition, so a topic should not mix records with and without the header.
    """
    seq_num = col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")
    if "headers" in kafka_df.columns:
        seq_header = get(
            F.filter("headers", lambda header: header.key == _SEQUENCE_HEADER), 0
        )
        seq_num = coalesce(seq_header.value.cast("string").try_cast("long"), seq_num)
    return kafka_df.select(
        seq_num.alias("sequence_number"),
        col("key").cast("string").alias("partition_key"),
        col("value").alias("payload"),
        col("timestamp").alias("published_at"),
    )


def as_messages(events: DataFrame) -> DataFrame:
    """Convert order events to messages with a JSON payload, keyed by customer."""
    return events.select(
        "sequence_number",
        col("customer_id").alias("partition_key"),
        encode_payload(struct(*ORDER_FIELDS)).alias("payload"),
        col("arrived_at").alias("published_at"),
    )


def to_topic(events: DataFrame) -> DataFrame:
    """Convert order events to deduplicated Kafka records with a sequence number header.

    Kafka preserves per-key ordering only with a single producer, so one task sends all of a key's
    records. Only their serialization and deduplication are distributed across tasks.
    """
    messages = as_messages(events).dropDuplicates(["sequence_number"])
    sorted_df = messages.repartition("partition_key").sortWithinPartitions(
        "sequence_number"
    )
    seq_num = col("sequence_number").cast("string").cast("binary")
    headers = array(struct(lit(_SEQUENCE_HEADER).alias("key"), seq_num.alias("value")))
    return sorted_df.select("partition_key", "payload", headers).toDF(
        "key", "value", "headers"
    )


def as_deliveries(messages: DataFrame) -> DataFrame:
    """Wrap each message in a single-record delivery."""
    record = struct(
        replace(base64(col("payload").cast("binary")), lit("\r\n")).alias("data"),
        col("sequence_number").cast("string").alias("sequence_number"),
        "partition_key",
    )
    return messages.select(
        col("sequence_number").alias("batch_id"),
        col("published_at").alias("delivered_at"),
        array(record).alias("records"),
    )


def write_order_stream(
    events: DataFrame, name: str, sink: str, sink_format: str = "parquet", **options
) -> None:
    """Publish deduplicated order events to Kafka or a directory, in sequence order per customer.

    File sinks use ``name`` as both the idempotency key and the file name prefix. Files are
    range-partitioned by (customer, sequence number), so a high-volume customer can span several.
    If names sort in publish order, reading by file name preserves each customer's message order.
    """
    if sink_format == "kafka":
        to_topic(events).write.save(format="kafka", topic=sink, **options)
        return
    sort_keys = ["customer_id", "sequence_number"]
    # Range partitioning co-locates duplicates, so deduplication needs no extra shuffle.
    deduped_df = latest_per_key(
        events.repartitionByRange(*sort_keys), sort_keys, ["arrived_at"]
    )
    writer = as_messages(deduped_df.sortWithinPartitions(sort_keys)).write.format(
        sink_format
    )
    append_once(
        events.sparkSession, writer.options(**options), sink, name, prefix=f"{name}-"
    )
