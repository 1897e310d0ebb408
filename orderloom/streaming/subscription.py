"""Subscribe to a running order stream from its latest offset."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    floor,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import period_start
from orderloom.schemas import DELIVERY_SCHEMA
from orderloom.sources.files import SharedPath, read_folder
from orderloom.sources.streams import read_order_stream
from orderloom.streaming.order_job import OrderSinks
from orderloom.streaming.runner import parse_batch_id, is_stateful, start_foreach_batch

MAX_RECORDS = 100
MAX_SECONDS = 5

# Size of the batch ID range reserved for each micro-batch.
_IDS_PER_MICRO_BATCH = 10**10

# Deliveries with the same timestamp are counted in slices of this many consecutive IDs.
_SLICE_IDS = 2**16


def subscribe_from_latest(
    spark: SparkSession, source: str, checkpoint: str
) -> DataFrame:
    """Stream the deliveries added to a Parquet folder after ``checkpoint`` first subscribed.

    The starting offset is persisted, so a restart still reads what arrived while the job was down.
    """

    def get_latest_offset() -> str:
        latest_id = (
            read_folder(spark, source, DELIVERY_SCHEMA)
            .agg(F.max("batch_id"))
            .first()[0]
        )
        return "" if latest_id is None else str(latest_id)

    offset = (SharedPath(spark, checkpoint) / "start_position").remember(
        get_latest_offset
    )
    deliveries = read_order_stream(spark, source)
    return deliveries.filter(col("batch_id") > int(offset)) if offset else deliveries


def rebatch(
    deliveries: DataFrame,
    max_records: int = MAX_RECORDS,
    max_seconds: int = MAX_SECONDS,
    first_id: int = 0,
) -> DataFrame:
    """Regroup records, in order of arrival, into batches of bounded size and time span.

    Each batch takes the delivery time of its last record, and its ID is ``first_id`` plus the
    number of preceding records. The limits apply regardless of micro-batch size and do not
    throttle the stream. Deliveries that share an ID are republished messages and are deduplicated.
    """
    deliveries = deliveries.dropDuplicates(["batch_id"])
    window = period_start(col("delivered_at"), max_seconds).alias("window")
    sizes = deliveries.select(
        "delivered_at", "batch_id", window, array_size("records").alias("n")
    )
    offsets = _add_record_offsets(sizes)

    record_offset = col("overall") + col("position")
    sorted_records = sort_array(collect_list(struct(record_offset, "record")))
    return (
        offsets.join(deliveries.drop("delivered_at"), "batch_id")
        .select("*", posexplode("records").alias("position", "record"))
        .groupBy("window", floor((col("in_window") + col("position")) / max_records))
        .agg(
            (F.min(record_offset) + first_id).alias("batch_id"),
            F.max("delivered_at").alias("delivered_at"),
            sorted_records["record"].alias("records"),
        )
        .select(DELIVERY_SCHEMA.names)
    )


def _add_record_offsets(sizes: DataFrame) -> DataFrame:
    """Add each delivery's record offset within its window (``in_window``) and ``overall``.

    Uses a hierarchical prefix sum: deliveries within slices, slices within windows, then across
    windows, whose number per day is fixed. No sampling is involved, so intermediate results do
    not need to be persisted.
    """

    def prefix_sum(spec: WindowSpec) -> Column:
        return zeroifnull(
            F.sum("n").over(spec.rowsBetween(Window.unboundedPreceding, -1))
        )

    keys = ["delivered_at", "slice"]
    sliced = sizes.withColumn("slice", floor(col("batch_id") / _SLICE_IDS))
    slices = sliced.groupBy("window", *keys).agg(F.sum("n").alias("n"))
    windows = slices.groupBy("window").agg(F.sum("n").alias("n"))
    starts = slices.withColumn(
        "slice_start", prefix_sum(Window.partitionBy("window").orderBy(keys))
    )
    starts = starts.join(
        windows.withColumn("start", prefix_sum(Window.orderBy("window"))), "window"
    )
    offset_in_slice = prefix_sum(Window.partitionBy(keys).orderBy("batch_id"))
    return (
        sliced.join(starts.select(*keys, "slice_start", "start"), keys)
        .withColumn("in_window", col("slice_start") + offset_in_slice)
        .withColumn("overall", col("start") + col("in_window"))
    )


def start_subscription(
    deliveries: DataFrame,
    output_folder: str,
    checkpoint: str,
    interval: str | None = f"{MAX_SECONDS} seconds",
    max_records: int = MAX_RECORDS,
    max_seconds: int = MAX_SECONDS,
) -> StreamingQuery:
    """Run the streaming job on batches of up to ``max_records`` records or ``max_seconds``.

    ``deliveries`` comes from ``subscribe_from_latest``, or from a topic with one record per
    delivery.
    """
    sinks = OrderSinks(deliveries.sparkSession, output_folder)

    def process_batch(df: DataFrame, name: str) -> None:
        if not df.isEmpty():
            first_id = parse_batch_id(name) * _IDS_PER_MICRO_BATCH
            batches = rebatch(df, max_records, max_seconds, first_id)
            sinks.write(batches, name, is_stateful(sinks.spark, checkpoint))

    return start_foreach_batch(deliveries, process_batch, checkpoint, interval)
