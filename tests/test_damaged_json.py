"""Fuzz tests checking JSON validation against Python's parser on corrupted synthetic input."""

import json
import random

import pytest

from orderloom.operators import stream_records
from orderloom.operators.raw_records import parse_records
from orderloom.sources.tables import read_table
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.rows import BASE_TIME, make_delivery, make_df, record, write_tables

VALID_JSON = (
    '{"order_id": "o\\u00e91", "customer_age": 30, "gift": {"tags": ["a", 1.5e3]}, '
    '"order_date": "2024-11-05", "is_prime_member": true, "total_amount": -9.5, "note": null}'
)
JSON_FRAGMENTS = [
    *'{}[]",:\\ \t\0\ufeffé-+.0eE',
    "",
    "",
    "tru",
    "null",
    "{}",
    "[]",
    '"a"',
    "/**/",
]


def corrupt_text(rng, text):
    for _ in range(rng.randint(1, 2)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(JSON_FRAGMENTS)
            + text[pos + rng.choice([0, 0, 1, 1, 4]) :]
        )
    return text


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(3)
    texts = [
        corrupt_text(
            rng, rng.choice([VALID_JSON, VALID_JSON, f"[{VALID_JSON}, {VALID_JSON}]"])
        )
        for _ in range(12_000)
    ]
    lines = [
        {
            "file_path": "orders/2024/11/05/a",
            "line_no": n,
            "landed_at": BASE_TIME,
            "line_text": text,
        }
        for n, text in enumerate(texts)
    ]
    deliveries = [make_delivery(n, record(text)) for n, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("damaged")
    return write_tables(path, raw_order_lines=lines, stream_batches=deliveries)


def test_raw_line_parsing_matches_reference(spark, folder):
    records = parse_records(read_table(spark, folder, "raw_order_lines"))
    assert_rows(
        records.select("line_no", "element_no", "reason"), plain.raw_records(folder)
    )


def test_stream_record_decoding_matches_reference(spark, folder):
    decoded = stream_records.decode_records(read_table(spark, folder, "stream_batches"))
    enriched = stream_records.enrich_records(decoded).select(
        "batch_id", "total_amount", "order_day"
    )
    assert_rows(enriched, plain.read_valid_records(folder))


def test_extreme_payloads_are_processed_or_dead_lettered(spark):
    payloads = [
        '{"order_id": "a", "total_amount": 1e999, "customer_age": -1e-999}',
        '{"order_id": "b", "total_amount": %s, "quantity": %s}' % ("9" * 60, "9" * 60),
        '{"order_id": "\\ud800", "order_size": {"x": 1, "x": 2}, "order_id": "c"}',
        '{"order_id": "d", "deep": %s}' % ("[" * 5000 + "]" * 5000),
        '{"order_id": "e", "total_amount": %s}' % ("9" * 5000),
    ]
    deliveries = make_df(
        spark, "stream_batches", [make_delivery(1, *map(record, payloads))]
    )
    decoded = stream_records.decode_records(deliveries)
    enriched = stream_records.enrich_records(decoded)
    landed = [
        json.loads(row.line_text)
        for row in stream_records.landing_lines(enriched).collect()
    ]
    assert [order["order_id"] for order in landed] == ["a", "b", "c"]
    assert len(stream_records.keyed_orders(enriched).collect()) == 3
    assert_rows(stream_records.dead_letters(decoded).select("record_no"), [(4,), (5,)])
