"""Streaming I/O for archive files on shared storage, for use inside Spark tasks."""

import gzip
import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from orderloom.session import target_parallelism

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1024**2


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Recursively list ``file`` URIs whose names match ``pattern``, without reading contents."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(directory, "binaryFile").selectExpr("path AS file")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition rows evenly across tasks, since each small row represents an entire file."""
    return files.repartition(target_parallelism(files.sparkSession))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it is single- or multi-member gzip."""
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES) as stream:
        is_compressed = stream.peek(2).startswith(_GZIP_MAGIC)
        yield gzip.GzipFile(fileobj=stream) if is_compressed else stream


@contextmanager
def create_archive(uri: str) -> Iterator[BinaryIO]:
    """Write a hidden temp file and rename it on success, so failed tasks leave no partial output."""
    fs, path = _resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield up to ``length`` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    while length and (chunk := stream.read1(min(length, _CHUNK_BYTES))):
        length -= len(chunk)
        yield chunk
