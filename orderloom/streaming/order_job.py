"""Streaming job that turns deliveries into keyed orders, lake files, dead letters and reports."""

import logging
from collections.abc import Callable, Collection
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import stream_records as records
from orderloom.operators.keyed import resolve_read_requests, summarize_table
from orderloom.operators.latest import numeric_sort_key
from orderloom.schemas import BATCH_REPORT_SCHEMA, DEAD_LETTER_SCHEMA
from orderloom.session import cached, run_concurrently, repartition_if_small
from orderloom.sources import lake
from orderloom.sources.files import append_parquet, has_appended, read_folder
from orderloom.sources.keyed import KeyedTable
from orderloom.streaming.runner import is_stateful, start_foreach_batch

log = logging.getLogger(__name__)

SINKS = ("orders", "arrays", "lines", "dead_letters", "reports")


class OrderSinks:
    """The streaming job's ``SINKS``, each stored in its own subfolder of ``folder``.

    "arrays" is the raw zone read by the batch job, and "lines" holds the same records as JSON
    Lines for SQL queries. "orders" holds each order's latest record, ranked by sequence number,
    then delivery, then position. Only the ``enabled`` sinks are written. With ``lineage``, each
    landed record also includes the ID of its source delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        enabled: Collection[str] = SINKS,
        lineage: bool = True,
    ):
        if not enabled or not set(enabled) <= set(SINKS):
            raise ValueError(f"Choose one or more sinks from {SINKS}, not {enabled}.")
        self.spark = spark
        self.enabled = enabled
        self.lineage = lineage
        self._folder = folder
        self.array_zone = f"{folder}/arrays"
        self.line_zone = f"{folder}/lines"
        self._dead_letters = f"{folder}/dead_letters"
        self._reports = f"{folder}/reports"
        seq_num = col("sequence_number")
        version = [
            ~seq_num.startswith("-"),
            numeric_sort_key(seq_num),
            "batch_id",
            "record_no",
        ]
        self.orders = KeyedTable(spark, f"{folder}/orders", ["order_id"], version)

    def start_from(self, snapshot: DataFrame) -> None:
        """Bootstrap the keyed table, if missing, from a snapshot that predates all deliveries."""
        metadata_types = {
            "processed_timestamp": "timestamp",
            "batch_id": "long",
            "record_no": "int",
        }
        null_metadata = {
            name: lit(None).cast(dtype) for name, dtype in metadata_types.items()
        }
        seq_num = col("sequence_number").cast("string")
        if not self.orders.exists:
            self.orders.upsert(
                snapshot.withColumns({"sequence_number": seq_num, **null_metadata})
            )

    def write(self, deliveries: DataFrame, name: str, stateful: bool = False) -> None:
        """Decode a micro-batch once and write it to the sinks concurrently.

        Any failed write fails the micro-batch. A replay skips sinks that already committed it.
        If all of them did, the input is not read at all, unless the stream is ``stateful``.
        """
        decoded = records.decode_records(deliveries)
        should_cache = stateful or not all(
            self._has_written(sink, name) for sink in self.enabled
        )
        with cached(decoded) if should_cache else nullcontext():
            # A sink that committed the micro-batch may still have staged files to move into place.
            writers = self._writes(decoded, name)
            run_concurrently(self.spark, *[writers[sink] for sink in self.enabled])

    def dead_letters(self) -> DataFrame:
        """Return all records that failed processing."""
        return read_folder(self.spark, self._dead_letters, DEAD_LETTER_SCHEMA)

    def reports(self) -> DataFrame:
        """Return the batch report for each delivery."""
        return read_folder(self.spark, self._reports, BATCH_REPORT_SCHEMA)

    def _has_written(self, sink: str, name: str) -> bool:
        if sink == "orders":
            return self.orders.has_applied(name)
        return has_appended(self.spark, f"{self._folder}/{sink}", name)

    def _writes(self, decoded: DataFrame, name: str) -> dict[str, Callable[[], None]]:
        valid = records.enrich_records(decoded)
        failed = records.dead_letters(decoded)
        lines = records.landing_lines(valid, self.lineage)
        write_lines = partial(lake.append_lines, name=name)
        write_parquet = partial(append_parquet, name=name)
        return {
            "orders": lambda: self.orders.upsert(records.keyed_orders(valid), name),
            "arrays": lambda: write_lines(
                records.landing_arrays(lines), self.array_zone
            ),
            "lines": lambda: write_lines(lines, self.line_zone),
            "dead_letters": lambda: write_parquet(
                failed.hint("rebalance"), self._dead_letters
            ),
            "reports": lambda: write_parquet(
                records.batch_report(decoded), self._reports
            ),
        }


def start_order_job(
    deliveries: DataFrame,
    output_folder: str,
    checkpoint: str,
    interval: str | None = None,
    sinks: Collection[str] = SINKS,
    lineage: bool = True,
) -> StreamingQuery:
    """Start a query that writes ``deliveries`` to the ``OrderSinks`` under ``output_folder``."""
    order_sinks = OrderSinks(deliveries.sparkSession, output_folder, sinks, lineage)

    def process_batch(df: DataFrame, name: str) -> None:
        order_sinks.write(
            repartition_if_small(df), name, is_stateful(order_sinks.spark, checkpoint)
        )

    return start_foreach_batch(deliveries, process_batch, checkpoint, interval)


def read_orders(output_folder: str, requests: DataFrame) -> DataFrame:
    """Look up full items in the job's keyed table for (request_kind, lookup_key) requests.

    Also logs the table's item count and a sample item.
    """
    orders = OrderSinks(requests.sparkSession, output_folder).orders.read()
    stats = summarize_table(orders, "orders", "order_id").first()
    log.info(
        "%s holds %d orders, such as %s",
        output_folder,
        stats.item_count,
        stats.sample_item,
    )
    return resolve_read_requests(requests, orders)
