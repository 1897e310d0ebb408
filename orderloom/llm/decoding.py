"""Decode one layer of escaping, Base64 or compression wherever it occurs in a text.

Decoded bytes are held as Latin-1 text (one character per byte), so all layers are searched alike.
"""

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from html.entities import html5
from itertools import groupby
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Percent, backslash and HTML escapes; full-width forms; and invisible characters, including the
# null bytes of UTF-16.
ESCAPE = (
    r"%u[0-9A-Fa-f]{4}|%[0-9A-Fa-f]{2}"
    r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"'nrt]"
    r"|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|&[A-Za-z]{2,8};"
    "|[\uff01-\uff5e\u200b-\u200d\u2060\ufeff\u00ad\\x00]"
)
BASE64_DIGIT = "[A-Za-z0-9+/_-]"
# Encoded text has one of these after its first character, and an ordinary word does not.
BASE64_INDICATOR = "[A-Z0-9+/_-]"

_ESCAPE = re.compile(ESCAPE)
_BASE64 = re.compile(
    rf"{BASE64_DIGIT}{{16,}}(?:(?<={BASE64_DIGIT}{{60}})\r?\n{BASE64_DIGIT}+)*"
)
_BASE64_INDICATOR = re.compile(BASE64_INDICATOR)
_LINE_BREAK = re.compile(r"\r?\n")
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}
_FULL_WIDTH_SHIFT = 0xFEE0

# Magic bytes and streaming decompressor factory for each compression format.
_FORMATS = {
    "gzip": ("\x1f\x8b\x08", lambda: zlib.decompressobj(zlib.MAX_WBITS | 16)),
    "zlib": ("\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", lzma.LZMADecompressor),
    "zstd": ("\\(\xb5/\xfd", lambda: zstandard.ZstdDecompressor().decompressobj()),
}
COMPRESSED = "|".join(f"(?P<{name}>{magic})" for name, (magic, _) in _FORMATS.items())
_COMPRESSED = re.compile(COMPRESSED)
_DECOMPRESSION_ERRORS = (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError)
# Feed input in small chunks so that none can expand beyond a few tens of megabytes.
_FEED_BYTES = 32
_CHUNK_CHARS = 1024**2


class Decoded(NamedTuple):
    """A decoded segment of a text. ``locate`` maps a decoded span back to its source span.

    For a compressed stream, ``rest`` yields any remaining chunks after ``text``.
    """

    encoding: str
    text: str
    locate: Callable[[int, int], Span]
    rest: Iterator[str] | None = None


def unwrap(text: str, limit: int) -> Iterator[Decoded]:
    """Decode each encoded segment of ``text``, pausing decompression past ``limit`` bytes."""
    yield from _unescaped_lines(text)
    yield from _base64_runs(text)
    yield from _compressed_streams(text, limit)


def _substitute_with_offsets(
    pattern: re.Pattern, convert: Callable[[str], str], text: str, start: int, end: int
) -> tuple[str, Callable[[int, int], Span]]:
    """Replace matches in a span of ``text``; return the result and a mapping to source offsets."""
    parts, offsets, source_spans, size = [], [], [], 0

    def append_part(part: str, source_span: Span) -> None:
        nonlocal size
        if part:
            parts.append(part)
            offsets.append(size)
            source_spans.append(source_span)
            size += len(part)

    for match in pattern.finditer(text, start, end):
        append_part(text[start : match.start()], (start, match.start()))
        append_part(convert(match[0]), match.span())
        start = match.end()
    append_part(text[start:end], (start, end))
    offsets.append(size)

    def locate(begin: int, stop: int) -> Span:
        first = bisect_right(offsets, begin) - 1
        last = bisect_right(offsets, stop - 1) - 1
        return (
            source_spans[first][0] + begin - offsets[first],
            source_spans[last][1] + stop - offsets[last + 1],
        )

    return "".join(parts), locate


def _unescape(escape: str) -> str:
    if len(escape) == 1:
        return chr(ord(escape) - _FULL_WIDTH_SHIFT) if escape > "\uff00" else ""
    if len(escape) == 2:
        return _CONTROLS.get(escape[1], escape[1])
    if escape[0] == "&" and escape[1] != "#":
        entity_value = html5.get(escape[1:], "")
        return entity_value if len(entity_value) == 1 else escape
    is_decimal = escape[1] == "#" and escape[2].isdigit()
    code_point = int(escape.strip("%\\&#uUxX{};"), 10 if is_decimal else 16)
    return chr(code_point) if code_point <= 0x10FFFF else escape


def _unescaped_lines(text: str) -> Iterator[Decoded]:
    """Unescape consecutive lines with escapes as one block, as the content may be line-wrapped."""
    end = -1
    for has_escapes, lines in groupby(
        text.split("\n"), lambda line: bool(_ESCAPE.search(line))
    ):
        start = end + 1
        end = end + sum(len(line) + 1 for line in lines)
        if has_escapes:
            unescaped, locate = _substitute_with_offsets(
                _ESCAPE, _unescape, text, start, end
            )
            if unescaped and unescaped != text[start:end]:
                yield Decoded("escapes", unescaped, locate)


def _base64_runs(text: str) -> Iterator[Decoded]:
    """Decode each Base64 run at all four alignments, as a path or name may precede the data."""
    for match in _BASE64.finditer(text):
        if not _BASE64_INDICATOR.search(text, match.start() + 1, match.end()):
            continue
        encoded, to_source = _substitute_with_offsets(
            _LINE_BREAK, lambda _: "", text, *match.span()
        )
        for offset in range(4):
            count = len(encoded) - offset
            data = base64.urlsafe_b64decode(encoded[offset:] + "A" * (-count % 4))[
                : count * 3 // 4
            ]

            def locate(
                start: int, end: int, offset=offset, to_source=to_source
            ) -> Span:
                return to_source(offset + start * 4 // 3, offset + (end * 4 + 2) // 3)

            yield Decoded("base64", data.decode("latin-1"), locate)


class _LazyDecompressor:
    """Decompresses a stream embedded in a text on demand."""

    def __init__(self, text: str, magic_match: re.Match):
        self._text = text
        self._decoder = _FORMATS[magic_match.lastgroup][1]()
        self._start = self._end = magic_match.start()
        self._is_finished = False

    def read(self, limit: int = _CHUNK_CHARS) -> str:
        """Decompress until the output exceeds ``limit``. Returns "" when no valid data remains."""
        data = bytearray()
        while not self._is_finished and len(data) <= limit:
            chunk = self._text[self._end : self._end + _FEED_BYTES].encode(
                "latin-1", "replace"
            )
            try:
                data += self._decoder.decompress(chunk)
            except _DECOMPRESSION_ERRORS:
                self._is_finished = True
            else:
                self._end += len(chunk) - len(self._decoder.unused_data)
                self._is_finished = self._decoder.eof or self._end == len(self._text)
        return data.decode("latin-1")

    def locate(self, *_: int) -> Span:
        return self._start, self._end


def _compressed_streams(text: str, limit: int) -> Iterator[Decoded]:
    """Decompress each stream up to any corruption. Every span maps to all input consumed so far."""
    for magic_match in _COMPRESSED.finditer(text):
        stream = _LazyDecompressor(text, magic_match)
        if first_chunk := stream.read(limit):
            yield Decoded(
                magic_match.lastgroup, first_chunk, stream.locate, iter(stream.read, "")
            )
