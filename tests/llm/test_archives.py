"""Tests for ARC parsing and ARC-to-WARC conversion. All captures and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

from orderloom.llm.arc import ArcReader
from orderloom.llm.archive_conversion import convert_arc_to_warc
from orderloom.llm.warc import read_warc

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n"
# A payload that could be mistaken for ARC or WARC record headers.
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.2.3.4 20080101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n\xff\x00"
)
LARGE_PAYLOAD = bytes(range(256)) * 20_000


def record(version, url, content, date="20080102030405", kind="text/html"):
    v2_fields = " 200 - - 0 file.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_version_block(version):
    return record(
        version, "filedesc://file.arc", b"%d 0 test\n" % version, kind="text/plain"
    )


def test_parses_v1_and_v2_headers_in_one_file():
    parts = [
        part
        for version in (2, 1)
        for part in (
            make_version_block(version),
            record(
                version,
                "http://a/é b",
                HEADER_LIKE_PAYLOAD,
                "200801020304",
                "text/html; charset=x",
            ),
        )
    ]
    reader = ArcReader(io.BytesIO(b"".join(parts)))
    records = list(reader)
    assert [rec.offset for rec in records] == [
        len(b"".join(parts[:i])) for i in range(4)
    ]
    fields = (
        "http://a/%C3%A9%20b",
        "192.0.2.1",
        datetime(2008, 1, 2, 3, 4),
        "text/html; charset=x",
    )
    assert records[1][1:] == records[3][1:] == (*fields, HEADER_LIKE_PAYLOAD, False)
    assert (reader.skipped_bytes, reader.ended_early) == (0, False)


def test_skips_corrupt_bytes_and_reports_truncation():
    corrupt = b"not a header\nhttp://a/ 192.0.2.1 20081301000000 text/html 0\n"
    truncated = b"http://c/ 192.0.2.1 20080101000000 text/html 999999999999\nshort"
    arc_bytes = (
        make_version_block(1) + corrupt + record(1, "http://b/", b"whole") + truncated
    )
    for stream in (
        io.BytesIO(arc_bytes),
        gzip.open(io.BytesIO(gzip.compress(arc_bytes)[:-8])),
    ):
        reader = ArcReader(stream)
        contents = [(rec.content, rec.truncated) for rec in reader]
        assert contents[1:] == [(b"whole", False), (b"short", True)]
        assert (reader.skipped_bytes, reader.ended_early) == (len(corrupt), True)


def test_round_trip_with_revisits_across_files(spark, tmp_path):
    v1_records = [
        make_version_block(1),
        record(1, "http://later/", HTTP_HEADER + HEADER_LIKE_PAYLOAD, "20090101000000"),
        record(1, "http://long/", HTTP_HEADER + LARGE_PAYLOAD),
        record(1, "dns:example.com", b"192.0.2.1", kind="text/dns"),
        record(1, "ftp://file/", HEADER_LIKE_PAYLOAD, kind="no-type"),
        record(1, "http://empty/", HTTP_HEADER),
    ]
    v2_records = [make_version_block(2), record(2, "http://also-empty/", HTTP_HEADER)]
    v2_records += [
        record(2, f"http://{host}/", HTTP_HEADER + HEADER_LIKE_PAYLOAD)
        for host in ("first", "tie", "tie")
    ]
    (tmp_path / "in put" / "deep").mkdir(parents=True)
    (tmp_path / "in put" / "a.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "in put" / "deep" / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )

    source = str(tmp_path / "in put")
    target = str(tmp_path / "out put")
    report = convert_arc_to_warc(spark, source, target, least_revisit_bytes=1)
    assert sorted(row[2:] for row in report.collect()) == [
        (5, 2, 0, False),
        (6, 1, 0, False),
    ]
    rows = read_warc(spark, target).collect()
    assert len({row.record_id for row in rows}) == len(rows) == 11
    assert all(row.intact for row in rows)

    by_uri = {row.target_uri: row for row in rows}
    assert by_uri.pop(None).record_type == "warcinfo"
    assert {uri: (row.record_type, row.payload) for uri, row in by_uri.items()} == {
        "http://first/": ("response", HEADER_LIKE_PAYLOAD),
        "http://tie/": ("revisit", b""),
        "http://later/": ("revisit", b""),
        "http://long/": ("response", LARGE_PAYLOAD),
        "http://empty/": ("response", b""),
        "http://also-empty/": ("response", b""),
        "dns:example.com": ("response", b"192.0.2.1"),
        "ftp://file/": ("resource", HEADER_LIKE_PAYLOAD),
    }
    revisit = by_uri["http://later/"]
    digest = base64.b32encode(hashlib.sha1(HEADER_LIKE_PAYLOAD).digest())
    assert revisit.refers_to == by_uri["http://first/"].record_id
    assert revisit.payload_digest == f"sha1:{digest.decode()}"
    assert (revisit.date, revisit.http_head) == (
        datetime(2009, 1, 1),
        HTTP_HEADER.decode(),
    )
    warc_bytes = gzip.decompress((tmp_path / "out put" / "a.arc.warc.gz").read_bytes())
    assert warc_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert warc_bytes.endswith(
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(HTTP_HEADER), HTTP_HEADER)
    )


def test_empty_input_folder(spark, tmp_path):
    assert (
        convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "out")).collect() == []
    )
    assert read_warc(spark, str(tmp_path / "out")).collect() == []
