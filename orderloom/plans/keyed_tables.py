"""Keyed order and customer tables, maintained by upserts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.keyed import customer_changes, initial_customers, order_changes
from orderloom.sources.keyed import KeyedTable


class OrderTable(KeyedTable):
    """Orders keyed by ``order_id``; the version with the highest sequence number is current."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["order_id"], ["sequence_number"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from an order snapshot, unless it already exists."""
        if not self.exists:
            self.upsert(snapshot)

    def merge(self, events: DataFrame) -> None:
        """Upsert order events. Idempotent and safe for out-of-order events."""
        self.upsert(order_changes(events))

    def restore(
        self, snapshot: DataFrame, events: DataFrame, cutoff: date | datetime
    ) -> None:
        """Restore into a new table from a snapshot and the events that arrived before ``cutoff``."""
        _raise_if_exists(self)
        self.start_from(snapshot)
        self.merge(events.filter(col("arrived_at") < timestamp_literal(cutoff)))


class CustomerTable(KeyedTable):
    """Profiles keyed by ``customer_id``; the version with the highest write ID is current."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["customer_id"], ["write_id"])

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the table from a customer snapshot, unless it already exists."""
        if not self.exists:
            self.upsert(initial_customers(snapshot))

    def merge(self, writes: DataFrame) -> None:
        """Upsert profile writes. Idempotent and safe for out-of-order writes."""
        self.upsert(customer_changes(writes))

    def restore(
        self, snapshot: DataFrame, writes: DataFrame, cutoff: date | datetime
    ) -> None:
        """Restore into a new table from a snapshot and the profile writes before ``cutoff``."""
        _raise_if_exists(self)
        self.start_from(snapshot)
        self.merge(writes.filter(col("written_at") < timestamp_literal(cutoff)))

    def profiles(self) -> DataFrame:
        """Return the current profile for each customer."""
        return self.read().drop("write_id")


def _raise_if_exists(table: KeyedTable) -> None:
    if table.exists:
        raise FileExistsError(
            "A table is restored into a new folder, never over another table."
        )
