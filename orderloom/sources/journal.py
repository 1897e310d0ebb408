"""A changelog of the order versions included in stored aggregates."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orderloom.functions.dates import week_start
from orderloom.operators.joins import semi_join
from orderloom.operators.latest import latest_per_key
from orderloom.session import materialize
from orderloom.sources.versioned import VersionedTable

SIGN = "sign"
WEEK = "order_week"

# Compact a weekly partition once it spans more than this many directories.
MAX_FOLDERS = 64


def active_entries(entries: DataFrame) -> DataFrame:
    """Sum the signs of matching journal entries and drop those that net to zero."""
    columns = [name for name in entries.columns if name != SIGN]
    net_df = entries.groupBy(columns).agg(F.sum(SIGN).cast("int").alias(SIGN))
    return net_df.filter(col(SIGN) != 0)


def distinct_weeks(entries: DataFrame) -> list[date]:
    """Return the distinct ``WEEK`` values. Their low cardinality makes them safe to collect."""
    return [row[WEEK] for row in entries.select(WEEK).distinct().collect()]


class OrderJournal:
    """A signed changelog of order versions: +1 adds a version and -1 retracts the previous one.

    The journal is append-only and partitioned by order week. Versions require ``order_id``,
    ``sequence_number`` and ``order_timestamp``; any other columns are passed through.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, [WEEK])

    @property
    def mark(self) -> str | None:
        """The idempotency key of the last ``record`` call."""
        return self._table.mark

    def entries(self, weeks: Collection[date] | None = None) -> DataFrame:
        """Read the journal entries, optionally restricted to ``weeks``."""
        return self._table.read(None if weeks is None else [(week,) for week in weeks])

    def last_changes(self) -> DataFrame:
        """Read the entries written by the last ``record`` call."""
        return self._table.read_last_write()

    def record(
        self, versions: DataFrame, mark: str, known_keys: DataFrame | None = None
    ) -> DataFrame:
        """Append changes for the ``versions`` (one per order) that are newer than the journal's.

        Returns the changes, even if ``mark`` shows they were committed before a restart. If the
        caller knows which orders may already be in the journal, it can pass their ``order_id`` and
        ``WEEK`` as ``known_keys``; otherwise the ID column is scanned to find them. Only the
        matching weekly partitions are read in full.
        """
        if self.mark != mark:
            self._gather_crowded_weeks()
            self._table.append(self._changes(versions, known_keys), mark)
        return self.last_changes()

    def _changes(self, versions: DataFrame, known_keys: DataFrame | None) -> DataFrame:
        new_df = versions.withColumns(
            {WEEK: week_start(col("order_timestamp")), SIGN: lit(1)}
        )
        if not self._table.exists:
            return new_df
        if known_keys is None:
            stored_keys = self.entries().select("order_id", WEEK)
            known_keys = materialize(
                semi_join(stored_keys, versions.select("order_id"))
            )
        history_df = self.entries(distinct_weeks(known_keys))
        ids = known_keys.select("order_id")
        latest_df = latest_per_key(
            semi_join(history_df, ids), ["order_id"], ["sequence_number"]
        )
        retractions = latest_df.withColumn(SIGN, lit(-1))

        def to_struct(entries: DataFrame, name: str) -> DataFrame:
            return entries.select("order_id", struct(new_df.columns).alias(name))

        is_new_order = col("old").isNull()
        is_newer = col("new.sequence_number") > col("old.sequence_number")
        changes = when(is_new_order, array("new")).when(is_newer, array("new", "old"))
        joined_df = to_struct(new_df, "new").join(
            to_struct(retractions, "old"), "order_id", "left"
        )
        return joined_df.select(inline(changes))

    def _gather_crowded_weeks(self) -> None:
        paths_by_week = self._table.partition_folders()
        if fragmented := [
            week for week, paths in paths_by_week.items() if len(paths) > MAX_FOLDERS
        ]:
            self._table.replace_partitions(
                active_entries(self._table.read(fragmented)), fragmented
            )
