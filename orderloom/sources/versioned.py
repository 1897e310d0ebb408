"""Versioned Parquet tables with atomic commits.

Overwriting a directory leaves it unreadable while the job runs, and permanently if the job fails.
Instead, every write goes to a new directory, and a small JSON manifest then lists the directories
that make up the table::

    <table>/data/write=00000007-1f3a9c2e/order_year=2024/.../part-....parquet
    <table>/versions/00000007.json

Concurrent writers are not supported. Files are never deleted; ``unused_folders`` lists the
directories that a retention policy may expire.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderloom.schemas import STRING
from orderloom.sources.files import SharedPath, empty_dataframe

WRITE = "write"

Partition = Sequence[object]


@dataclass(frozen=True)
class Write:
    """A manifest entry for one write directory and its active partitions."""

    name: str
    size: int
    partitions: list[str]
    is_whole: bool = True

    def only(self, partitions: Collection[str]) -> "Write":
        subset = [partition for partition in self.partitions if partition in partitions]
        return replace(
            self,
            partitions=subset,
            is_whole=self.is_whole and subset == self.partitions,
        )


class VersionedTable:
    """A snapshot of the table at ``path``, as of this object's creation or its last commit.

    Partition values must be non-null numbers, dates or strings without special characters. Each
    write can store an idempotency key (``mark``), such as a micro-batch name, so that a restarted
    job can detect that the write was already committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partition_by = list(partition_by)
        self.version = 0
        self.mark: str | None = None
        self.schema = StructType()
        self.writes: list[Write] = []
        self._data = self.path / "data"
        if latest_manifest := (self.path / "versions").last_entry():
            self._adopt(
                json.loads((self.path / "versions" / latest_manifest).read_text())
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, optionally pruning to the given partitions before listing files."""
        writes = self.writes
        if partitions is not None:
            partition_paths = self._folder_names(partitions)
            writes = [write.only(partition_paths) for write in writes]
        return self.read_writes(writes).drop(WRITE)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest version."""
        return self.read_writes(self.writes[-1:]).drop(WRITE)

    def read_writes(self, writes: Iterable[Write]) -> DataFrame:
        """Read the given writes, with a ``WRITE`` column that sorts in commit order."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType([*self.schema, StructField(WRITE, STRING)])
        paths = [
            f"{self._data}/{WRITE}={write.name}/{partition}"
            for write in writes
            if write.partitions
            for partition in ([""] if write.is_whole else write.partitions)
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.load(paths, "parquet", schema, basePath=str(self._data))
        return df.select(schema.names)

    def append(self, df: DataFrame, mark: str | None = None) -> None:
        """Append ``df`` to the table."""
        self.commit(df, self.writes, mark)

    def replace(self, df: DataFrame, mark: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(df, [], mark)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``, dropping those for which it has no rows."""
        replaced = self._folder_names(partitions)
        retained_writes = [
            write.only(set(write.partitions) - replaced) for write in self.writes
        ]
        self.commit(df, retained_writes, self.mark)

    def commit(
        self, df: DataFrame, retained_writes: Sequence[Write], mark: str | None
    ) -> None:
        """Commit a new table version consisting of ``retained_writes`` and ``df``."""
        retained_writes = [write for write in retained_writes if write.partitions]
        schema = self._widened(df.schema) if retained_writes else df.schema
        version = self.version + 1
        new_write = self._write(df, f"{version:08d}-{uuid.uuid4().hex[:8]}")
        manifest = {
            "version": version,
            "mark": mark,
            "partition_by": self.partition_by,
            "schema": schema.toNullable().jsonValue(),
            "writes": [asdict(write) for write in [*retained_writes, new_write]],
        }
        (self.path / "versions" / f"{version:08d}.json").create_text(
            json.dumps(manifest)
        )
        self._adopt(manifest)

    def partition_folders(self) -> dict[tuple[str, ...], list[str]]:
        """Return each partition's directories, keyed by its partition values as strings."""
        base_uri = self._data.uri()
        paths: dict[tuple[str, ...], list[str]] = {}
        for write in self.writes:
            for partition in write.partitions:
                values = tuple(
                    part.partition("=")[2] for part in partition.split("/") if part
                )
                paths.setdefault(values, []).append(
                    f"{base_uri}/{WRITE}={write.name}/{partition}"
                )
        return paths

    def unused_folders(self) -> list[str]:
        """List directories that were superseded or orphaned by failed writes up to this version."""
        active = {
            f"{WRITE}={write.name}/{partition}".rstrip("/")
            for write in self.writes
            for partition in write.partitions
        }
        next_version_prefix = f"{WRITE}={self.version + 1:08d}"
        paths = self._data.entries(1 + len(self.partition_by))
        return [
            f"{self._data}/{p}"
            for p in paths
            if p not in active and p < next_version_prefix
        ]

    def _write(self, df: DataFrame, name: str) -> Write:
        write_path = self._data / f"{WRITE}={name}"
        if not self.partition_by:
            df.write.parquet(str(write_path))
            return Write(name, write_path.size(), [""])
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        rebalanced_df = df.hint("rebalance", *self.partition_by)
        rebalanced_df.write.partitionBy(self.partition_by).parquet(str(write_path))
        return Write(
            name, write_path.size(), write_path.entries(len(self.partition_by))
        )

    def _widened(self, new_schema: StructType) -> StructType:
        existing = {field.name: field.dataType.simpleString() for field in self.schema}
        for field in new_schema:
            dtype = field.dataType.simpleString()
            if existing.get(field.name, dtype) != dtype:
                raise TypeError(
                    f"{field.name} is {existing[field.name]} in {self.path}, not {dtype}"
                )
        return StructType(
            [*self.schema, *[f for f in new_schema if f.name not in existing]]
        )

    def _folder_names(self, partitions: Iterable[Partition]) -> set[str]:
        return {
            "/".join(
                f"{name}={value}"
                for name, value in zip(self.partition_by, row, strict=True)
            )
            for row in partitions
        }

    def _adopt(self, manifest: dict) -> None:
        self.version = manifest["version"]
        self.mark = manifest["mark"]
        self.partition_by = manifest["partition_by"]
        self.schema = StructType.fromJson(manifest["schema"])
        self.writes = [Write(**write) for write in manifest["writes"]]
