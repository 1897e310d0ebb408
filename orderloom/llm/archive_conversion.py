"""Convert a collection of ARC files to WARC, deduplicating payloads.

The first pass lists every capture with its payload digest. Spark groups the captures by digest to
select the original for each payload. The second pass rewrites each file, replacing duplicates with
revisit records. Payloads are streamed from file to file and never shuffled.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.arc import ArcReader, ArcRecord
from orderloom.llm.archive_files import (
    create_archive,
    repartition_files,
    list_files,
    open_archive,
)
from orderloom.llm.steps import store
from orderloom.llm.warc import (
    HTTP_RESPONSE,
    encode_record,
    to_record_batches,
    format_sha1_digest,
    split_http,
)
from orderloom.sources.files import SharedPath

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Placeholders that ARC files use for an unknown IP address or content type.
_MISSING_VALUES = {"", "-", "0", "0.0.0.0", "no-type"}
_DEFAULT_CONTENT_TYPE = "application/octet-stream"
_CAPTURE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["file", "record_id", "target_uri", "date", "http_head", "digest"], pa.string()
    )
    | dict.fromkeys(["offset", "payload_bytes"], pa.int64())
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["arc_file", "warc_file"], pa.string())
    | dict.fromkeys(["records", "revisits", "skipped_bytes"], pa.int64())
    | {"ended_early": pa.bool_()}
)


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    least_revisit_bytes: int = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to ``.warc.gz`` and return a per-file report.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses become ``response``, and
    everything else becomes ``resource``. Complete HTTP responses with identical payloads of at
    least ``least_revisit_bytes`` are deduplicated: one is kept and the rest become ``revisit``
    records that refer to it. The retained record has the lowest ``precedence``, an expression over
    ``date``, ``target_uri`` and ``http_head`` that defaults to the date. Ties are broken by file,
    then offset.

    Record IDs are derived from the file name and record, so task retries and reruns write identical
    bytes. Corrupt files are converted as far as they are readable, with ``skipped_bytes`` and
    ``ended_early`` in the report. With no input files, the report is empty and no archives are
    written.
    """
    source = SharedPath(spark, arc_dir).uri()
    target = SharedPath(spark, warc_dir)
    files = list_files(spark, arc_dir, "*.{arc,arc.gz}")
    list_captures = partial(_list_captures, source=source)
    captures = store(
        repartition_files(files).mapInArrow(
            list_captures, from_arrow_schema(_CAPTURE_SCHEMA)
        )
    )
    captures = captures.where(col("payload_bytes") >= least_revisit_bytes)

    rank = (col("date") if precedence is None else precedence).alias("rank")
    record_ref = struct("record_id", "target_uri", "date").alias("identity")
    original_ref = F.min(struct(rank, "file", "offset", record_ref)).identity
    digest_groups = captures.groupBy("digest").agg(
        original_ref.alias("original"), count("*").alias("copies")
    )
    revisits = (
        captures.join(store(digest_groups.where("copies > 1")), "digest")
        .where(col("record_id") != col("original.record_id"))
        .groupBy("file")
        .agg(collect_list(struct("offset", "original")).alias("revisits"))
    )

    convert_files = partial(_convert_files, source=source, target=target.uri())
    files_to_convert = repartition_files(files.join(revisits, "file", "left"))
    report = store(
        files_to_convert.mapInArrow(convert_files, from_arrow_schema(_REPORT_SCHEMA))
    )
    (target / "_SUCCESS").remember(str)
    return report


def _warc_fields(name: str, record: ArcRecord) -> dict[str, str | None]:
    """Build the WARC header fields for a record from the ARC file ``name``."""
    date = f"{record.date.isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{name} {record.offset} {date} {record.url}"
    )
    common_fields = {
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Truncated": "unspecified" if record.truncated else None,
    }
    if record.is_version_block:
        warcinfo_fields = {
            "WARC-Filename": _warc_name(name),
            "Content-Type": "text/plain",
        }
        return {"WARC-Type": "warcinfo", **common_fields, **warcinfo_fields}

    http_head, payload = split_http(record.content)
    content_type = (
        _DEFAULT_CONTENT_TYPE
        if record.content_type in _MISSING_VALUES
        else record.content_type
    )
    return {
        "WARC-Type": (
            "response" if http_head or record.url.startswith("dns:") else "resource"
        ),
        **common_fields,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in _MISSING_VALUES else record.ip,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": HTTP_RESPONSE if http_head else content_type,
    }


def _warc_name(arc_name: str) -> str:
    """Return the WARC file name, keeping the full ARC name to avoid output collisions."""
    return f"{arc_name}.warc.gz"


def _list_captures(
    batches: Iterator[pa.RecordBatch], source: str
) -> Iterator[pa.RecordBatch]:
    def read_captures(uri: str) -> Iterator[dict]:
        with open_archive(uri) as stream:
            for record in ArcReader(stream):
                http_head, payload = split_http(record.content)
                if not http_head or record.truncated or record.is_version_block:
                    continue
                fields = _warc_fields(uri.removeprefix(f"{source}/"), record)
                yield {
                    "file": uri,
                    "offset": record.offset,
                    "record_id": fields["WARC-Record-ID"],
                    "target_uri": record.url,
                    "date": fields["WARC-Date"],
                    "http_head": http_head.decode("latin-1"),
                    "digest": fields["WARC-Payload-Digest"],
                    "payload_bytes": len(payload),
                }

    uris = (uri for batch in batches for uri in batch["file"].to_pylist())
    return to_record_batches(
        (row for uri in uris for row in read_captures(uri)), _CAPTURE_SCHEMA
    )


def _convert_files(
    batches: Iterator[pa.RecordBatch], source: str, target: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, revisits in zip(batch["file"].to_pylist(), batch["revisits"]):
            originals_by_offset = {
                entry["offset"]: entry["original"] for entry in revisits.as_py() or []
            }
            report = _convert_file(
                uri, uri.removeprefix(f"{source}/"), target, originals_by_offset
            )
            yield pa.RecordBatch.from_pylist([report], _REPORT_SCHEMA)


def _convert_file(
    uri: str, name: str, target: str, originals_by_offset: dict[int, dict]
) -> dict:
    warc_file = f"{target}/{_warc_name(name)}"
    record_count = 0
    with open_archive(uri) as stream, create_archive(warc_file) as output:
        reader = ArcReader(stream)
        for record in reader:
            fields, block = _warc_fields(name, record), record.content
            if original := originals_by_offset.get(record.offset):
                block, _ = split_http(block)
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["target_uri"],
                    "WARC-Refers-To-Date": original["date"],
                }
            output.write(encode_record(fields, block))
            record_count += 1
    return {
        "arc_file": uri,
        "warc_file": warc_file,
        "records": record_count,
        "revisits": len(originals_by_offset),
        "skipped_bytes": reader.skipped_bytes,
        "ended_early": reader.ended_early,
    }
