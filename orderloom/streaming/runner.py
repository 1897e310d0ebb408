"""Helpers for starting streaming queries with idempotent micro-batch writes.

Each query takes a trigger ``interval`` such as "5 seconds". Without one it uses ``availableNow``
to process the available data and then stop, which suits scheduled runs and backfills.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import cached, overridden, repartition_if_small, use_utc
from orderloom.sources.files import SharedPath, append_parquet

BatchHandler = Callable[[DataFrame, str], None]

# Without a watermark, state is never evicted and must be stored on disk rather than on the heap.
# Session configuration takes precedence over these defaults.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    stream: DataFrame,
    sink: Callable[[DataStreamWriter], DataStreamWriter],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` from ``checkpoint``, using ``sink`` to configure the writer's output."""
    spark = stream.sparkSession
    use_utc(spark)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", checkpoint
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    with overridden(spark, settings):
        return sink(writer).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch name.

    Batch names are stable across replays, so sinks use them as idempotency keys. They never collide
    across checkpoints. An error in ``handler`` fails the query before the batch is committed.
    """
    marker = SharedPath(stream.sparkSession, checkpoint) / "stream_name"
    stream_name = marker.remember(lambda: uuid.uuid4().hex)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Spark turns adaptive execution off for a stateful stream, but these are batch queries.
        with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(df, f"{stream_name}-{batch_id}")

    return start_query(
        stream,
        lambda w: w.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def parse_batch_id(name: str) -> int:
    """Extract the micro-batch ID from a batch name."""
    return int(name.rpartition("-")[2])


def is_stateful(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether a started query has state, which Spark commits only if all rows are read."""
    return (SharedPath(spark, checkpoint) / "state").exists()


def start_updates(
    aggregate: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a streaming aggregate, caching updated rows for ``handler``.

    Spark commits state as those rows are computed, so they are fully materialized here once, even
    during a replay that does not need them.
    """

    def process_batch(df: DataFrame, name: str) -> None:
        with cached(df):
            handler(df, name)

    return start_foreach_batch(aggregate, process_batch, checkpoint, interval)


def start_appending(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and append it to a Parquet folder exactly once."""

    def append_batch(df: DataFrame, name: str) -> None:
        append_parquet(transform(repartition_if_small(df)), folder, name)

    return start_foreach_batch(stream, append_batch, checkpoint, interval)
