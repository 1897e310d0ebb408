"""Tables that hold one current row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.operators.joins import (
    anti_join,
    fits_broadcast,
    semi_join,
    push_down_key_filter,
)
from orderloom.operators.latest import latest_per_key
from orderloom.sources.versioned import WRITE, VersionedTable

_DELETED = "_deleted"

# Maximum number of writes merged on read; exceeding it triggers compaction.
MAX_WRITES = 16

# Below this size, shuffling a write is cheaper than checking whether a broadcast join is possible.
LARGE_WRITE_BYTES = 256 * 1024**2

# Maximum number of lookup keys pushed down to the scan to skip pages in the key-sorted files.
MAX_PUSHDOWN_KEYS = 1000


class KeyedTable:
    """A merge-on-read table in which a row fully replaces the earlier row with the same ``keys``.

    The row with the highest ``version`` is kept, with ties broken by the latest write. An upsert
    writes only the incoming rows, so its cost does not grow with the table; rows are deduplicated
    on read. Upserts are idempotent and atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[Column | str] = (),
    ):
        self.keys = list(keys)
        self._version = list(version)
        self._table = VersionedTable(spark, path)

    @property
    def exists(self) -> bool:
        return self._table.exists

    def has_applied(self, mark: str) -> bool:
        """Return whether the last upsert used ``mark`` as its idempotency token."""
        return self._table.mark == mark

    def upsert(
        self, rows: DataFrame, mark: str | None = None, deleted: DataFrame | None = None
    ) -> None:
        """Insert or replace ``rows``, and delete any keys in ``deleted`` absent from ``rows``."""
        if mark is not None and self.has_applied(mark):
            return
        changes = rows.withColumn(_DELETED, lit(False))
        if deleted is not None:
            if self._version:
                raise ValueError(
                    "A deletion has no version, so it cannot outrank a versioned row."
                )
            tombstones = deleted.select(*self.keys, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        order_by = [~col(_DELETED), *self._version]
        self._table.commit(
            latest_per_key(changes, self.keys, order_by), self._table.writes, mark
        )
        if len(self._table.writes) > MAX_WRITES:
            self._merge_from(self._first_outweighed_write())

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the full or partial keys in ``keys``."""
        if keys is None:
            rows = self._all_winners()
        else:
            stored = push_down_key_filter(
                self._table.read_writes(self._table.writes), keys, MAX_PUSHDOWN_KEYS
            )
            rows = self._winners(semi_join(stored, keys))
        return rows.filter(~col(_DELETED)).drop(_DELETED, WRITE)

    def compact(self) -> None:
        """Merge all writes into one so that reads need no shuffle."""
        if len(self._table.writes) > 1:
            self._merge_from(0)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, [*self._version, WRITE])

    def _all_winners(self) -> DataFrame:
        """Return the latest row per key across all writes, including tombstones.

        When the other writes are small, only rows of the largest write whose keys overlap with
        them are shuffled.
        """
        *smaller_writes, largest_write = sorted(
            self._table.writes, key=lambda write: write.size
        )
        base = self._table.read_writes([largest_write])
        if not smaller_writes:
            return base
        deltas = self._table.read_writes(smaller_writes)
        changed_keys = deltas.select(self.keys)
        if largest_write.size < LARGE_WRITE_BYTES or not fits_broadcast(changed_keys):
            return self._winners(base.union(deltas))
        return anti_join(base, changed_keys).union(
            self._winners(semi_join(base, changed_keys).union(deltas))
        )

    def _first_outweighed_write(self) -> int:
        """Return the index of the write at which compaction should start.

        Choose the first write no larger than all later writes combined, or else the second-to-last
        write. This avoids rewriting a large write to compact a few small ones.
        """
        sizes = [write.size for write in self._table.writes]
        candidate_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(candidate_indices, len(sizes) - 2)

    def _merge_from(self, first: int) -> None:
        retained_writes = self._table.writes[:first]
        writes_to_merge = self._table.writes[first:]
        rows = self._winners(self._table.read_writes(writes_to_merge))
        if not retained_writes:
            rows = rows.filter(~col(_DELETED))
        self._table.commit(rows.drop(WRITE), retained_writes, self._table.mark)
