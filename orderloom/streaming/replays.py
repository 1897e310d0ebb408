"""Deduplicate the at-least-once order feed into an exactly-once stream."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.streaming.runner import start_query


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by sequence number, regardless of how late duplicates arrive.

    State holds only the sequence numbers. Spark shuffles every input row to the state store, so
    each Arrow batch is deduplicated map-side first to keep a burst of replays from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["sequence_number"], return_index=True)
            yield batch.take(first_indices)

    return events.mapInArrow(deduplicate_batches, events.schema).dropDuplicates(
        ["sequence_number"]
    )


def start_deduplication(
    events: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated events to a Parquet folder."""
    return start_query(
        deduplicate_events(events),
        lambda writer: writer.format("parquet").option("path", folder),
        checkpoint,
        interval,
    )
