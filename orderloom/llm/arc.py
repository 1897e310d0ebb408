"""Reader for ARC, the web archive format that preceded WARC.

Each record starts with a header line whose last field is the length of the content that follows.
The first record in a file is a version block, which determines the format of subsequent headers.
"""

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from orderloom.llm.archive_files import read_chunks

# Legacy crawlers left spaces in URLs and content types, and some truncated the date.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?)"
)
_LENGTH = rb" (?P<length>\d{1,18})\r?\n"
# Version 2 adds the result code, checksum, location, offset and file name.
_HEADERS = {
    b"1": re.compile(_COMMON_FIELDS + _LENGTH),
    b"2": re.compile(_COMMON_FIELDS + rb" (?:\d+|-) \S+ \S+ \d+ \S+" + _LENGTH),
}
_MAX_HEADER_BYTES = 1024**2
_UNSAFE_BYTE = re.compile(rb"[^\x21-\x7e]")
_DECOMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` locates its header in the uncompressed file; ``date`` is in UTC."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    content: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith("filedesc:")


class ArcReader:
    """Iterate over the records of an ARC file, or of several concatenated files.

    Corrupt input does not raise. Lines that are not valid headers for the current version are
    skipped and counted in ``skipped_bytes``. A record shorter than its declared length is marked
    ``truncated``. Truncation or a decompression error stops iteration and sets ``ended_early``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._offset = 0
        self._header = _HEADERS[b"1"]
        self.skipped_bytes, self.ended_early = 0, False

    def __iter__(self) -> Iterator[ArcRecord]:
        try:
            while not self.ended_early and (
                line := self._stream.readline(_MAX_HEADER_BYTES)
            ):
                if record := self._read_record(line):
                    yield record
                elif line.strip():
                    self.skipped_bytes += len(line)
                self._offset += len(line) + (len(record.content) if record else 0)
        except _DECOMPRESSION_ERRORS:
            self.ended_early = True

    def _read_record(self, line: bytes) -> ArcRecord | None:
        if line.startswith(b"filedesc:"):
            header_match = _HEADERS[b"2"].fullmatch(line) or _HEADERS[b"1"].fullmatch(
                line
            )
        else:
            header_match = self._header.fullmatch(line)
        if not header_match or not (date := _parse_date(header_match["date"].decode())):
            return None

        content = self._read_content(int(header_match["length"]))
        url = _percent_encode(header_match["url"])
        ip = _percent_encode(header_match["ip"])
        content_type = " ".join(
            map(_percent_encode, header_match["content_type"].split())
        )
        record = ArcRecord(
            self._offset, url, ip, date, content_type, content, self.ended_early
        )
        if record.is_version_block:
            self._header = _HEADERS.get(content.partition(b" ")[0], header_match.re)
        return record

    def _read_content(self, length: int) -> bytes:
        content = bytearray()
        try:
            for chunk in read_chunks(self._stream, length):
                content += chunk
        except _DECOMPRESSION_ERRORS:
            self.ended_early = True
        self.ended_early |= len(content) < length
        return bytes(content)


def _parse_date(digits: str) -> datetime | None:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}")
    except ValueError:
        return None


def _percent_encode(field: bytes) -> str:
    """Percent-encode bytes that are not allowed in a URI or header."""
    return _UNSAFE_BYTE.sub(lambda match: b"%%%02X" % match[0][0], field).decode()
