"""Hadoop file system utilities and idempotent appends."""

import copy
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Object stores implement rename as a copy, so run several renames concurrently.
_PARALLEL_MOVES = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on any file system accessible to Spark. For listings and small marker files only."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = path.rstrip("/")
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return self._at(f"{self._text}/{name}")

    def _at(self, path: str) -> "SharedPath":
        clone = copy.copy(self)
        clone._text = path
        return clone

    @property
    def _path(self) -> JavaObject:
        return self._path_class(self._text)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def entries(self, depth: int = 1) -> list[str]:
        """List the sorted relative paths at the given ``depth``, excluding hidden paths."""
        paths = [status.getPath().toString() for status in self._visible(depth)]
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_entry(self) -> str | None:
        """Return the last item of ``entries`` without fetching the others from the JVM."""
        statuses = self._visible(1)
        return statuses[-1].getPath().getName() if statuses else None

    def _visible(self, depth: int) -> Sequence[JavaObject]:
        pattern = self._at(escape_glob(self._text) + "/[^_.]*" * depth)
        return self._fs.globStatus(pattern._path) or []

    def move_to(self, target: "SharedPath") -> None:
        """Rename to ``target``, which must not exist."""
        destination = target._path
        if self._fs.exists(destination):
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def merge_into(self, target: "SharedPath", prefix: str = "") -> None:
        """Recursively move this directory's contents into ``target``.

        New subdirectories are moved whole. ``prefix`` is prepended to top-level entry names only.
        """
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            futures = [
                pool.submit(src.move_to, dst)
                for src, dst in self._moves(target, prefix)
            ]
        for future in futures:
            future.result()

    def _moves(
        self, target: "SharedPath", prefix: str = ""
    ) -> Iterator[tuple["SharedPath", ...]]:
        for name in self.entries():
            destination = target / f"{prefix}{name}"
            if destination.exists():
                yield from (self / name)._moves(destination)
            else:
                yield self / name, destination

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        folder, _, name = self._text.rpartition("/")
        temp_path = self._at(f"{folder}/_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def remember(self, compute: Callable[[], str]) -> str:
        """Return this file's contents, creating it from ``compute()`` if it does not exist."""
        if self.exists():
            return self.read_text()
        text = compute()
        self.create_text(text)
        return text


def append_once(
    spark: SparkSession,
    writer: DataFrameWriter,
    folder: str,
    name: str,
    prefix: str = "",
) -> None:
    """Append the writer's output to a plain directory, using ``name`` as the idempotency key.

    Files are staged, committed with a marker for ``name`` and then moved into place, with
    ``prefix`` prepended to top-level names. A retry after a crash resumes the move, or starts over
    if nothing was committed. It never duplicates data or modifies the files of another append.
    """
    root = SharedPath(spark, folder)
    staging = root / "_appends"

    def write_attempt() -> str:
        attempt_id = uuid.uuid4().hex
        writer.save(str(staging / attempt_id))
        return attempt_id

    committed_attempt_id = (staging / f"{name}.done").remember(write_attempt)
    (staging / committed_attempt_id).merge_into(root, prefix)


def has_appended(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether ``append_once`` has committed ``name``, so a retry would only move files."""
    return (SharedPath(spark, folder) / "_appends" / f"{name}.done").exists()


def append_parquet(rows: DataFrame, folder: str, name: str) -> None:
    """Append ``rows`` to an unpartitioned Parquet directory using ``append_once``."""
    append_once(rows.sparkSession, rows.write.format("parquet"), folder, name)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def read_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read an output directory, returning an empty DataFrame if nothing has been written yet."""
    if not SharedPath(spark, folder).entries():
        return empty_dataframe(spark, schema)
    return spark.read.load(folder, file_format, schema, **options)
