"""Write WARC 1.1 records and read directories of WARC files into a DataFrame."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, try_to_timestamp
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.archive_files import (
    repartition_files,
    list_files,
    open_archive,
    read_chunks,
)
from orderloom.llm.steps import BATCH_BYTES

HTTP_RESPONSE = "application/http; msgtype=response"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_ROW_BYTES = 512
# Maps output columns to the WARC header fields they are read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["file", *_FIELDS, "http_head"], pa.string())
    | {"payload": pa.binary(), "intact": pa.bool_()}
)


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the blank line) and payload.

    Non-HTTP blocks are returned as the payload, with empty headers.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if missing or empty."""
    value = regexp_extract(
        "http_head", rf"(?im)^{re.escape(name)}:[ \t]*(.*?)[ \t]*$", 1
    )
    return nullif(value, lit(""))


def encode_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, adding its content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (headers.encode(), block)
    return zlib.compress(record, wbits=_GZIP_WBITS)


def _decode_records(
    stream: BinaryIO, uri: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{uri} holds {line[:40]!r} where a WARC record should begin"
            )
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, b"".join(
            read_chunks(stream, int(fields.get("content-length", 0)))
        )


def _read_rows(uri: str) -> Iterator[dict]:
    with open_archive(uri) as stream:
        for fields, block in _decode_records(stream, uri):
            is_http = fields.get("content-type", "").startswith("application/http")
            http_head, payload = split_http(block) if is_http else (b"", block)
            expected_digest = fields.get("warc-block-digest", "")
            yield {column: fields.get(name) for column, name in _FIELDS.items()} | {
                "file": uri,
                "http_head": http_head.decode("latin-1"),
                "payload": payload,
                "intact": (
                    expected_digest == format_sha1_digest(block)
                    if expected_digest.startswith("sha1:")
                    else None
                ),
            }


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow record batches of approximately ``BATCH_BYTES`` each."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += (
            _ROW_BYTES + len(row["http_head"]) + len(row.get("payload", b""))
        )
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, one row per record.

    Each row contains the WARC header fields and the block's ``http_head`` and ``payload``.
    ``intact`` indicates whether the block matches its declared SHA-1 digest, and is null if there
    is none. Files are streamed, so only individual records need to fit in memory. Non-WARC files
    raise an error.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file"].to_pylist())
        return to_record_batches(
            (row for uri in uris for row in _read_rows(uri)), _RECORD_SCHEMA
        )

    files = repartition_files(list_files(spark, folder, "*.{warc,warc.gz}"))
    records = files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("date", try_to_timestamp("date"))
