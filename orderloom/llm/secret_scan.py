"""Detect credentials in text, including under any number of nested encodings.

Documents are independent, so the scan is a single pass with no shuffle. A linear-time prefilter
selects the texts in each batch that contain a keyword, a key pattern or possibly encoded content.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_128_digest

from orderloom.llm.decoding import (
    BASE64_DIGIT,
    BASE64_INDICATOR,
    COMPRESSED,
    ESCAPE,
    Span,
    unwrap,
)
from orderloom.llm.steps import limit_arrow_batch_size

_KEYWORD = "(?i:password|passwd|secret|token|api_?key)"

# Maps each secret kind to its pattern and the minimum length of its capture group.
RULES = {
    "assign": (
        re.compile(rf"""{_KEYWORD}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
OVERSIZED = "oversized"
KINDS = (*RULES, OVERSIZED)
MAX_DECODED_CHARS = 16 * 1024**2

# Matches every text in which a rule or a decoder could find something.
_PREFILTER_PATTERN = "|".join(
    [
        _KEYWORD,
        "AKIA",
        "[0-9a-f]{24}",
        f"{BASE64_DIGIT}{{8}}{BASE64_INDICATOR}|{BASE64_DIGIT}{BASE64_INDICATOR}{BASE64_DIGIT}{{8}}",
        ESCAPE,
        COMPRESSED,
    ]
)
_EXPANSION_FACTOR = 16
_SPACES = re.compile("  +")
# Overlap between chunks. Longer than any partial match once consecutive spaces are collapsed.
_OVERLAP = 64
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)


class Finding(NamedTuple):
    """A detection with its code point span (end exclusive) and encodings (outermost first)."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


class _Layer(NamedTuple):
    text: str
    encodings: tuple[str, ...] = ()
    ways_back: tuple[Callable[[int, int], Span], ...] = ()

    def in_document(self, span: Span) -> Span:
        for to_parent_span in reversed(self.ways_back):
            span = to_parent_span(*span)
        return span


def _detect_secret_kinds(chunks: Iterable[str]) -> list[str]:
    """Return the secret kinds in the concatenated ``chunks``, consuming them all one at a time."""
    tails = dict.fromkeys(RULES, "")
    for chunk in chunks:
        for kind, tail in list(tails.items()):
            pattern, min_length = RULES[kind]
            text = _SPACES.sub(" ", tail + chunk)
            resume_offset = 0
            for match in pattern.finditer(text):
                if len(match[1]) >= min_length:
                    del tails[kind]
                    break
                # A match at the end of this chunk may continue in the next one.
                resume_offset = (
                    match.end() if match.end() < len(text) else match.start()
                )
            else:
                tails[kind] = text[max(resume_offset, len(text) - _OVERLAP) :]
    return [kind for kind in RULES if kind not in tails]


def scan_text(text: str, decoded_chars: int = MAX_DECODED_CHARS) -> list[Finding]:
    """Scan one text for secrets and return the findings sorted by start, kind and end.

    Layers are decoded breadth-first until no new ones appear. A layer with the same content and
    document span as an earlier one, as in a self-containing archive, is skipped.
    """
    findings: dict[tuple[str, Span], Finding] = {}

    def add_finding(kind: str, layer: _Layer, span: Span) -> None:
        doc_span = layer.in_document(span)
        findings.setdefault((kind, doc_span), Finding(kind, *doc_span, layer.encodings))

    def scan_layer(layer: _Layer) -> None:
        for kind, (pattern, min_length) in RULES.items():
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    add_finding(kind, layer, match.span())

    worklist, seen = deque([_Layer(text)]), set()
    char_budget = decoded_chars + _EXPANSION_FACTOR * len(text)
    while worklist:
        layer = worklist.popleft()
        scan_layer(layer)
        for encoding, decoded, to_parent_span, remaining_chunks in unwrap(
            layer.text, char_budget
        ):
            inner = _Layer(
                decoded,
                (*layer.encodings, encoding),
                (*layer.ways_back, to_parent_span),
            )
            digest = xxh3_128_digest(decoded.encode(errors="surrogatepass"))
            layer_key = inner.in_document((0, len(decoded))), digest
            if len(decoded) > char_budget:
                if remaining_chunks is None:
                    scan_layer(inner)
                else:
                    for kind in _detect_secret_kinds(
                        chain([decoded], remaining_chunks)
                    ):
                        add_finding(kind, inner, (0, len(decoded)))
                add_finding(OVERSIZED, inner, (0, len(decoded)))
            elif layer_key not in seen:
                seen.add(layer_key)
                worklist.append(inner)
                char_budget -= len(decoded)
    return sorted(
        findings.values(), key=lambda f: (f.start, KINDS.index(f.kind), f.end)
    )


def find_secrets(
    docs: DataFrame, text_column: str = "text", decoded_chars: int = MAX_DECODED_CHARS
) -> DataFrame:
    """Add or replace ``secrets``, the sorted findings (kind, start, end, layers) of each full text.

    Each rule reports its leftmost non-overlapping matches, both in the raw text (where ``layers``
    is empty) and in all content decoded from it. Spans always refer to the original text. Null and
    empty texts have no findings, and duplicate rows have identical findings.

    Layers are queued for further decoding up to a budget of 16 times the text's length plus
    ``decoded_chars``. A layer over budget is still scanned in full, in chunks if compressed. Its
    nested encodings are not decoded, so it is also reported as ``oversized``.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, layers: array<string>>>"
    )
    def scan(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        findings = [
            scan_text(texts[row].as_py(), decoded_chars) if is_candidate else []
            for row, is_candidate in enumerate(candidate_mask)
        ]
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return docs.withColumn("secrets", scan(text_column))
