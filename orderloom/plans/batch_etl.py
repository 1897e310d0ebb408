"""Batch ETL from raw JSON files to processed orders, summaries and run metrics."""

import logging
import re
import uuid
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit, sequence, struct

from orderloom.functions.dates import timestamp_literal
from orderloom.operators import tallies
from orderloom.operators.enrich import (
    DAY_COLUMNS,
    INTEGER_COLUMNS,
    process_orders,
    select_processed,
)
from orderloom.operators.joins import anti_join, semi_join
from orderloom.operators.latest import numeric_sort_key
from orderloom.operators.quality import count_outcomes, current_orders, dedup_records
from orderloom.operators.raw_records import parse_records, split_corrupt
from orderloom.operators.summaries import SUMMARIES
from orderloom.schemas import DOUBLE, INPUT_TABLES, TIMESTAMP, LONG, STRING, struct_of
from orderloom.session import Clock, cached, materialize, run_concurrently, utc_now
from orderloom.sources import catalog, lake
from orderloom.sources.files import (
    SharedPath,
    append_once,
    empty_dataframe,
    read_folder,
)
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

PROCESSED_TABLE = "processed_orders"

# (year, month, day). A UTC offset can shift an order into a year outside Python's date range.
Day = tuple[int, ...]

RUN_METRICS = struct_of(
    job_name=STRING,
    start_time=TIMESTAMP,
    raw_records=LONG,
    processed_records=LONG,
    corrupt_records=LONG,
    duplicate_records=LONG,
    filtered_records=LONG,
    bad_timestamp_records=LONG,
    unique_customers=LONG,
    unique_products=LONG,
    total_revenue=DOUBLE,
    processing_date=TIMESTAMP,
)


class BatchOutput:
    """The tables that batch runs write under one output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine_folder = f"{folder}/quarantine"
        self.metrics_folder = f"{folder}/run_metrics"

    def processed(self) -> VersionedTable:
        """Return the processed orders table, partitioned by date."""
        return VersionedTable(
            self.spark, f"{self.folder}/{PROCESSED_TABLE}", DAY_COLUMNS
        )

    def loaded_counts(self) -> VersionedTable:
        """Return the counts table of the last fully loaded run. Its ``mark`` is that run's ID."""
        return VersionedTable(self.spark, f"{self.folder}/loaded_counts")

    def summary(self, name: str) -> VersionedTable:
        """Return the table for the named entry in ``SUMMARIES``."""
        return VersionedTable(self.spark, f"{self.folder}/summaries/{name}")

    def write_summary(self, name: str, orders: DataFrame) -> None:
        """Overwrite a summary with a single sorted Parquet file."""
        self._replace_summary(name, SUMMARIES[name].compute(orders))

    def update_summaries(self, table: VersionedTable) -> None:
        """Refresh stale summaries and set their ``mark`` to the processed table's version.

        Up-to-date summaries are skipped without reading any data. Unless the whole table is new,
        the update is incremental: the daily summary keeps its rows for unchanged days, and the
        others are rolled up from stored partial aggregates.
        """
        mark = table.writes[-1].name
        is_full_refresh = len(table.writes) == 1
        stale = [name for name in SUMMARIES if self.summary(name).mark != mark]
        if not stale:
            return
        partial_aggs = None if is_full_refresh else self._updated_tallies(table, mark)

        def update_summary(name: str) -> None:
            if is_full_refresh:
                rows = SUMMARIES[name].compute(table.read())
            elif name in tallies.SUMMARY_GROUP_KEYS:
                rows = tallies.rollup_summary(partial_aggs, name)
            else:
                rows = self._updated_days(name, table)
            self._replace_summary(name, rows, mark)

        run_concurrently(self.spark, *[partial(update_summary, name) for name in stale])

    def _updated_days(self, name: str, table: VersionedTable) -> DataFrame:
        summary_table = self.summary(name)
        unchanged, changed = _split_days_by_change(table, summary_table.mark)
        rows = SUMMARIES[name].compute(table.read(changed))
        if unchanged:
            rows = rows.union(_filter_by_days(summary_table.read(), unchanged))
        return rows

    def _updated_tallies(self, table: VersionedTable, mark: str) -> DataFrame:
        """Recompute partial aggregates from the earliest changed or emptied day onward."""
        agg_table = VersionedTable(self.spark, f"{self.folder}/tallies")
        if agg_table.mark != mark:
            unchanged, changed = _split_days_by_change(table, agg_table.mark)
            stored_days = (
                agg_table.read().select(DAY_COLUMNS).distinct().collect()
                if agg_table.exists
                else []
            )
            days = sorted(unchanged | changed | set(map(tuple, stored_days)))
            reusable_days = set(takewhile(lambda day: day in unchanged, days))
            stale_days = (unchanged | changed) - reusable_days
            rows = tallies.tally_days(table.read(stale_days), table.read(reusable_days))
            if reusable_days:
                rows = rows.unionByName(
                    _filter_by_days(agg_table.read(), reusable_days)
                )
            # Write without a shuffle so each summary's first-seen rows stay in separate files,
            # which the other summaries can skip.
            agg_table.replace(rows, mark)
        return agg_table.read()

    def _replace_summary(
        self, name: str, rows: DataFrame, mark: str | None = None
    ) -> None:
        # ``coalesce`` would also collapse the upstream aggregation into the single write task.
        sorted_rows = rows.repartition(1).sortWithinPartitions(
            SUMMARIES[name].sort_order()
        )
        self.summary(name).replace(sorted_rows, mark)

    def read_summary(self, name: str) -> DataFrame:
        """Read a summary. The result is empty until a run has loaded records."""
        table = self.summary(name)
        return (
            table.read()
            if table.exists
            else SUMMARIES[name].compute(_empty_processed_orders(self.spark))
        )

    def quarantine(self) -> DataFrame:
        """Read the corrupt records quarantined by all runs."""
        return lake.read_quarantine(self.spark, self.quarantine_folder)

    def run_metrics(self) -> DataFrame:
        """Read the metrics log, which has one row per completed run."""
        return read_folder(self.spark, self.metrics_folder, RUN_METRICS, "json")

    def append_run_metrics(
        self,
        counts: DataFrame,
        run: str,
        job_name: str,
        start_time: datetime,
        end_time: datetime,
    ) -> None:
        """Append a run's ``quality_counts`` to the log as a JSON line. Idempotent per ``run``."""
        metrics = counts.withColumns(
            {
                "job_name": lit(job_name),
                "start_time": timestamp_literal(start_time),
                "processing_date": timestamp_literal(end_time),
            }
        ).select(RUN_METRICS.names)
        writer = metrics.write.format("json").option("ignoreNullFields", False)
        append_once(self.spark, writer, self.metrics_folder, run)


class BatchJob:
    """Loads the JSON files under ``raw_folder`` into the tables of a ``BatchOutput``.

    Corrupt records are quarantined. The latest valid version of each order is enriched, stored and
    published as ``<database>.processed_orders``. The summaries are then overwritten, and a row of
    run metrics marks the run as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        database: str,
        raw_folder: str,
        output_folder: str,
        clock: Clock = utc_now,
    ):
        self.spark = spark
        self.job_name = job_name
        self.database = database
        self.raw_folder = raw_folder
        self.output = BatchOutput(spark, output_folder)
        self.clock = clock

    def run(self) -> None:
        """Run a full rebuild from all raw files. Nothing is written if there are no records."""
        self._load(
            lake.read_lines(self.spark, self.raw_folder), uuid.uuid4().hex, merge=False
        )

    def refresh(self) -> None:
        """Incrementally merge the raw files that no earlier refresh has fully processed.

        A streaming checkpoint tracks the files, so an interrupted refresh is resumed by the next
        one, which rereads the files only if their records were not all stored. Only the date
        partitions that gain or lose an order are rewritten.
        """
        if SharedPath(self.spark, self.raw_folder).entries():
            lines = lake.stream_lines(self.spark, self.raw_folder)
            checkpoint = f"{self.output.folder}/refresh_checkpoint"
            start_foreach_batch(
                lines, partial(self._load, merge=True), checkpoint
            ).awaitTermination()

    def publish(self, table: VersionedTable) -> None:
        """Sync the summaries and the catalog with the processed table."""
        orders = select_processed(table.read())
        self.output.update_summaries(table)
        catalog.create_database(
            self.spark, self.database, f"{self.output.folder}/database"
        )
        catalog.publish_table(table, self.database, PROCESSED_TABLE, orders.columns)

    def published_orders(self) -> DataFrame:
        """Read the catalog table. The result is empty until a run has loaded records."""
        name = catalog.quoted(self.database, PROCESSED_TABLE)
        exists = self.spark.catalog.tableExists(name)
        return self.spark.table(name) if exists else _empty_processed_orders(self.spark)

    def _load(self, lines: DataFrame, run: str, merge: bool) -> None:
        now = self.clock()
        counts = self.output.loaded_counts()
        if counts.mark != run:
            deduped = materialize(dedup_records(parse_records(lines)))
            if deduped.isEmpty():
                log.info("%s found no records in %s", self.job_name, self.raw_folder)
                return
            self._store(deduped, run, now, merge)
            counts.replace(count_outcomes(deduped), run)
        self.publish(self.output.processed())
        self.output.append_run_metrics(
            counts.read(), run, self.job_name, now, self.clock()
        )

    def _store(self, deduped: DataFrame, run: str, now: datetime, merge: bool) -> None:
        valid = deduped.filter(col("stage") == "processed")
        # Store the sequence number so that a refresh can tell which version is newer.
        orders = process_orders(
            valid, self.job_name, now, "sequence_number", *INTEGER_COLUMNS
        )
        with_duplicates = deduped.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        _, corrupt = split_corrupt(with_duplicates)
        table = self.output.processed()
        write_orders = (
            partial(_merge, table) if merge and table.exists else table.replace
        )
        run_concurrently(
            self.spark,
            partial(write_orders, orders),
            partial(lake.write_quarantine, corrupt, self.output.quarantine_folder, run),
        )


def _split_days_by_change(
    table: VersionedTable, mark: str | None
) -> tuple[set[Day], set[Day]]:
    """Split the table's date partitions into those unchanged and those changed since ``mark``."""
    unchanged, changed = set(), set()
    for write in table.writes:
        days = {
            tuple(map(int, re.findall(r"-?\d+", folder))) for folder in write.partitions
        }
        (changed if write.name > (mark or "") else unchanged).update(days)
    return unchanged - changed, changed


def _filter_by_days(rows: DataFrame, days: set[Day]) -> DataFrame:
    day_keys = ["-".join(map(str, day)) for day in days]
    return rows.filter(concat_ws("-", *DAY_COLUMNS).isin(day_keys))


def _empty_processed_orders(spark: SparkSession) -> DataFrame:
    events = empty_dataframe(spark, INPUT_TABLES["order_events"])
    return process_orders(current_orders(events), "", utc_now(), *INTEGER_COLUMNS)


def _merge(table: VersionedTable, orders: DataFrame) -> None:
    """Upsert new orders and newer versions, keeping each order in only its current date partition.

    Change detection uses only IDs, sequence numbers and dates, so full rows are read only to be
    written.
    """
    version_cols = ["sequence_number", *DAY_COLUMNS]
    with cached(orders.select("order_id", *version_cols)) as incoming:
        stored = semi_join(table.read(), incoming.select("order_id")).select(
            "order_id", struct(*version_cols).alias("stored")
        )
        incoming_seq = col("sequence_number")
        stored_seq = col("stored.sequence_number")
        is_newer = col("stored").isNull() | (
            numeric_sort_key(incoming_seq) > numeric_sort_key(stored_seq)
        )
        with cached(incoming.join(stored, "order_id", "left")) as joined:
            newer = joined.filter(is_newer)
            outdated = joined.filter(~is_newer)
            replaced = newer.dropna(subset="stored").select("order_id", "stored.*")
            days = (
                newer.select(DAY_COLUMNS).union(replaced.select(DAY_COLUMNS)).distinct()
            )
            if changed_days := days.collect():
                retained = anti_join(
                    table.read(changed_days), replaced.select("order_id")
                )
                upserts = anti_join(orders, outdated.select("order_id"))
                table.replace_partitions(retained.unionByName(upserts), changed_days)
