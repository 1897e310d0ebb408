"""Tests for secret scanning in plain and encoded text. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries, secret_scan
from orderloom.llm.decoding import Decoded
from orderloom.llm.secret_scan import find_secrets, scan_text
from tests.llm.corpus import make_df, random_text, read_rows, write_tables

SECRET = "password='made-up-1'"
KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
REFERENCE_RULES = [
    (
        "assign",
        KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def make_base64_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "markup": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": make_base64_encoder(bytes),
    "wrapped": lambda text: base64.encodebytes(b"." * 50 + text.encode())
    .decode()
    .strip(),
    "utf-16": lambda text: base64.urlsafe_b64encode(text.encode("utf-16-le")).decode(),
    "gzip": make_base64_encoder(gzip.compress),
    "zlib": make_base64_encoder(zlib.compress),
    "bzip2": make_base64_encoder(bz2.compress),
    "xz": make_base64_encoder(lambda data: lzma.compress(data, preset=0)),
    "zstd": make_base64_encoder(zstandard.compress),
}


def reference_secret_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@settings(deadline=None, max_examples=80, derandomize=True)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=3))
def test_locates_secret_in_nested_encodings(encodings):
    encoded = SECRET
    for name in encodings:
        encoded = ENCODERS[name](encoded)
    findings = [
        finding
        for finding in scan_text(f"é😀 {encoded} end")
        if finding.kind == "assign"
    ]
    assert findings and all(
        3 <= finding.start < finding.end <= 3 + len(encoded) for finding in findings
    )


def test_spans_map_to_original_text_offsets():
    blob = base64.b64encode(b"12345 token=abcdef 12").decode()
    for text, expected_match, layers in [
        (
            "?a=1&" + quote(quote("token=abcdef")) + "%20b",
            "token%253Dabcdef",
            ("escapes",) * 2,
        ),
        (f"see /dir/{blob}", blob[8:24], ("base64",)),
        ("a ｔｏ\u200bken＝abcdef b", "ｔｏ\u200bken＝abcdef", ("escapes",)),
    ]:
        [finding] = scan_text(text)
        assert (text[finding.start : finding.end], finding.layers) == (
            expected_match,
            layers,
        )


@pytest.mark.parametrize(
    "held", ["ｔｏｋｅｎ=abcdef", "token＝abcdef", "token：ａｂｃｄｅｆ"]
)
def test_detects_full_width_forms_without_other_obfuscation(held):
    assert scan_text(f"a\nb {held} c") == [("assign", 4, 16, ("escapes",))]


def test_decoding_depth_is_unlimited():
    [finding] = scan_text("token&" + "amp;" * 300 + "equals;abcdef")
    assert len(finding.layers) == 301


def test_scan_terminates_on_decoding_cycle(monkeypatch):
    def reverse(text, limit):
        yield Decoded("reversed", text[::-1], lambda start, end: (0, len(text)))

    monkeypatch.setattr(secret_scan, "unwrap", reverse)
    assert scan_text("fedcba=nekot") == [("assign", 0, 12, ("reversed",))]


def test_reports_decompression_bomb_and_scans_truncated_stream():
    bomb = ENCODERS["bzip2"](" " * 1_000_000)
    assert [finding.kind for finding in scan_text(bomb, decoded_chars=1000)] == [
        "oversized"
    ]
    truncated = ENCODERS["gzip"](f"{SECRET} {random_text(1, 300)}")[:-200]
    assert [finding.layers for finding in scan_text(truncated)] == [("base64", "gzip")]


@pytest.mark.parametrize("name", ["gzip", "zlib", "bzip2", "xz", "zstd"])
def test_scans_entire_oversized_stream(name):
    filler = random_text(1, 200) + " ." * 700_000
    encoded = ENCODERS[name](f"{SECRET} {filler} AKIA{'A' * 16} {filler} {'0a' * 12}")
    findings = [
        finding
        for finding in scan_text(encoded, decoded_chars=0)
        if finding.layers == ("base64", name)
    ]
    assert [finding.kind for finding in findings] == [
        "assign",
        "access",
        "hex",
        "oversized",
    ]
    assert {(finding.start, finding.end) for finding in findings} == {
        (0, len(encoded.rstrip("=")))
    }


@pytest.mark.parametrize(
    "text",
    [
        SECRET,
        f"token{' ' * 200}={' ' * 200}abcdef",
        "token=token: abcdef",
        "0a" * 12,
        "a" * 23,
    ],
)
def test_findings_are_independent_of_chunk_boundaries(monkeypatch, text):
    def unwrap_in_chunks(_, limit):
        chunks = (text[i : i + chunk_size] for i in range(0, len(text), chunk_size))
        yield Decoded("gzip", "!" * (limit + 1), lambda start, end: (0, 1), chunks)

    monkeypatch.setattr(secret_scan, "unwrap", unwrap_in_chunks)
    expected = [span.partition(":")[0] for span in reference_secret_spans(text)]
    for chunk_size in range(1, 30):
        assert [finding.kind for finding in scan_text("x", decoded_chars=0)] == [
            *expected,
            "oversized",
        ]


def test_scans_escaped_line_exceeding_decode_limit():
    text = "token&" + "amp;" * 16 + "equals;abcdef" + " ." * 5000
    findings = scan_text(text, decoded_chars=0)
    assert [finding[:3] for finding in findings] == [
        ("assign", 0, 83),
        ("oversized", 0, len(text)),
    ]


def test_query_matches_reference_on_sample_data_and_edge_cases(
    spark, sample_dir, tmp_path
):
    texts = [
        None,
        "",
        "token=short",
        "token=token: abcdef",
        "ſecret=abcdef",
        "AKIA" + "A" * 15,
    ]
    texts += [
        "😀 API_KEY : '" + "0a" * 12,
        "AKIA" + "1" * 24,
        f"{random_text(1, 90_000)} {SECRET}",
    ]
    texts += [encode(SECRET) for encode in ENCODERS.values()] + [
        "ｔｏｋｅｎ=abcdef",
        "&#9999999;",
    ]
    texts += [doc["text"] for doc in read_rows(sample_dir, "documents")]
    data_dir = write_tables(tmp_path, documents=[*enumerate(texts), (7, texts[7])])
    result = queries.document_secrets(spark, data_dir).collect()

    assert len(result) == len(texts) + 1
    for row in result:
        plaintext_spans = reference_secret_spans(texts[row.doc_id])
        counts = [
            sum(span.startswith(kind) for span in plaintext_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(plaintext_spans).encode()).hexdigest()
        )
        unfiltered = scan_text(texts[row.doc_id] or "")
        assert row.spans == ",".join(
            f"{finding.kind}:{finding.start}:{finding.end}" for finding in unfiltered
        )


def test_empty_input(spark):
    assert find_secrets(make_df(spark, "documents", [])).collect() == []
