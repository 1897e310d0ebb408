"""Tests for crawling, loading and compacting JSON zones. The malformed lines are synthetic."""

import json
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.plans import crawl
from orderloom.plans.compaction import (
    NON_OBJECTS_PARTITION,
    OBJECTS_PARTITION,
    compact_zone,
)
from orderloom.plans.crawl import crawl_zone, field_value, load_objects
from orderloom.sources.lake import read_lines
from tests.support.compare import assert_rows
from tests.support.rows import make_df, write_lines

FIRST = date(2024, 10, 1)
SECOND = date(2024, 10, 2)


@pytest.fixture
def database():
    return f"lake_{uuid.uuid4().hex}"


def test_crawl_merges_types_and_registers_files_in_place(
    spark, tmp_path, database, caplog
):
    write_lines(
        tmp_path / "2024/10/01/a.json",
        '[{"id": 1, "size": 1, "code": 7, "old": true}, {"id": 2, "void": null, "ID": 0}]',
    )
    write_lines(
        tmp_path / "2024/10/02/b.json",
        json.dumps(
            {"id": 3, "size": 2.0, "code": "T", "slot": {"at": 9}, "long": 10**40}
        ),
    )
    fields_df = crawl_zone(spark, str(tmp_path), database, "raw")
    assert_rows(
        fields_df.drop("exceeds_bigint"),
        [
            ("id", "bigint", 3, 0, FIRST, SECOND, False),
            ("ID", "bigint", 1, 0, FIRST, FIRST, True),
            ("size", "double", 2, 0, FIRST, SECOND, False),
            ("code", "string", 2, 0, FIRST, SECOND, False),
            ("old", "boolean", 1, 0, FIRST, FIRST, True),
            ("void", "string", 1, 1, FIRST, FIRST, True),
            ("slot", "struct", 1, 0, SECOND, SECOND, False),
            ("long", "bigint", 1, 0, SECOND, SECOND, False),
        ],
    )
    assert_rows(
        spark.table(f"{database}.raw").select(
            "id", "code", "old", "slot.at", "long", "folder_day"
        ),
        [
            (1, "7", True, None, None, FIRST),
            (2, None, None, None, None, FIRST),
            (3, "T", None, "9", str(10**40), SECOND),
        ],
    )
    assert "['old', 'void']" in caplog.text and "['ID']" in caplog.text


def test_loads_evolve_schema_without_data_loss(spark, tmp_path, database):
    def load(load_id, day, *objects):
        line = {
            "file_path": f"orders/{day:%Y/%m/%d}/a",
            "line_text": json.dumps(objects),
        }
        load_objects(
            make_df(spark, "raw_order_lines", [line]),
            load_id,
            str(tmp_path),
            database,
            "raw",
        )
        return spark.table(f"{database}.raw")

    assert (
        dict(load("a", FIRST, {"till": 1, "wrap": True}, 404).dtypes)["till"]
        == "bigint"
    )
    assert dict(load("b", FIRST, {"till": None}).dtypes)["till"] == "bigint"
    load("c", SECOND, {"till": "T2", "tags": ["x"]})
    reloaded_df = load("c", SECOND, {"till": "T2", "tags": ["x"]})
    assert_rows(
        reloaded_df.select("till", "wrap", "tags", "folder_day"),
        [
            ("1", True, None, FIRST),
            (None, None, None, FIRST),
            ("T2", None, ["x"], SECOND),
        ],
    )


def test_compaction_splits_large_partitions_and_is_idempotent(spark, tmp_path):
    def read_objects(folder):
        lines = read_lines(spark, f"{tmp_path}/{folder}/{OBJECTS_PARTITION}").collect()
        return sorted(
            (json.loads(line.line_text) for line in lines),
            key=lambda record: record["n"],
        )

    objects = [
        {"n": n, "price": 5.0, "note": None, "deep": {"é": [1]}} for n in range(40)
    ]
    for record in objects[:30]:
        write_lines(
            tmp_path / f"raw/2024/10/01/{record['n']}.json", json.dumps([record])
        )
    write_lines(
        tmp_path / "raw/2024/10/02/a.json",
        *map(json.dumps, objects[30:]),
        "[7]",
        "{oops",
    )

    stats_df = compact_zone(
        read_lines(spark, f"{tmp_path}/raw"), f"{tmp_path}/once", file_bytes=500
    )
    large_day, small_day = stats_df.orderBy("folder_day").collect()
    assert (large_day.files_before, large_day.object_count) == (
        30,
        30,
    ) and 1 < large_day.files_after <= 5
    assert small_day == (SECOND, 1, 10, 40, 2, 1)
    non_objects_df = read_lines(spark, f"{tmp_path}/once/{NON_OBJECTS_PARTITION}")
    assert_rows(non_objects_df.select("line_text"), [("7",), ("{oops",)])

    compact_zone(
        read_lines(spark, f"{tmp_path}/once/{OBJECTS_PARTITION}"), f"{tmp_path}/twice"
    )
    assert (
        json.dumps(read_objects("once"))
        == json.dumps(read_objects("twice"))
        == json.dumps(objects)
    )


def test_compaction_preserves_numbers_not_representable_as_double(spark, tmp_path):
    objects = ['{"a": 12345678901234567.89, "b": [1, {"c": "],\\""}]}', '{"a":1e400}']
    write_lines(tmp_path / "raw/2024/10/01/a.json", f"[{objects[0]}, 7 , {objects[1]}]")
    compact_zone(read_lines(spark, f"{tmp_path}/raw"), f"{tmp_path}/out")
    assert_rows(
        read_lines(spark, f"{tmp_path}/out/{OBJECTS_PARTITION}").select("line_text"),
        zip(objects),
    )


def test_crawl_recovers_valid_objects_from_malformed_lines(spark, tmp_path, database):
    write_lines(
        tmp_path / "2024/10/01/a.json", '[{"id": 1}, 404, {"id": 2}]', '{"id": 9} oops'
    )
    write_lines(tmp_path / "2024/10/03/a.json", '{"id": 9')
    crawl_zone(spark, str(tmp_path), database, "raw")
    write_lines(tmp_path / "2024/10/01/late.json", '{"id": 3}')
    write_lines(tmp_path / "2024/10/02/a.json", '{"id": 4}')
    crawl_zone(spark, str(tmp_path), database, "raw")
    result_df = spark.table(f"{database}.raw").select("id", "folder_day")
    assert_rows(result_df, [(1, FIRST), (2, FIRST), (3, FIRST), (4, SECOND)])


def test_loads_preserve_values_and_existing_columns(
    spark, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(crawl, "MAX_COLUMNS", 3)
    records = [
        {"n": 2**53 + 1, "Note": "old"},
        {"n": 1.5, "note": "new", "p": 1, "q": 2, "r": 3},
    ]
    for load_id, record in enumerate(records):
        line = {"file_path": "orders/2024/10/01/a", "line_text": json.dumps(record)}
        lines_df = make_df(spark, "raw_order_lines", [line])
        load_objects(lines_df, str(load_id), str(tmp_path), database, "raw")
    table_df = spark.table(f"{database}.raw")
    assert table_df.columns == ["Note", "n", "p", crawl.OTHER_FIELDS, "folder_day"]
    assert_rows(
        table_df.select(
            [field_value(table_df, name) for name in ("n", "Note", "note", "r")]
        ),
        [(str(2**53 + 1), "old", None, None), ("1.5", None, "new", "3")],
    )


def test_parquet_crawl_handles_schema_drift_without_data_loss(
    spark, tmp_path, database
):
    row_by_day = {
        "01": {"size": 1, "long": 2**53 + 1, "code": 7, "old": True},
        "02": {
            "size": 2.5,
            "long": 0.5,
            "code": "T",
            "Code": False,
            "folder_day": "own",
        },
        "03": {"size": 3.5, "code": "U"},
    }
    for day, row in row_by_day.items():
        (tmp_path / f"2024/10/{day}").mkdir(parents=True)
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / f"2024/10/{day}/a.parquet"
        )
    assert_rows(
        crawl_zone(spark, str(tmp_path), database, "raw", "parquet"),
        [
            ("size", "bigint,double", "double", 3, False),
            ("long", "bigint,double", "string", 2, True),
            ("code", "bigint,string", "string", 3, False),
            ("Code", "boolean", "boolean", 1, True),
            ("old", "boolean", "boolean", 1, True),
            ("folder_day", "string", "string", 1, True),
        ],
    )
    table_df = spark.table(f"{database}.raw")
    field_names = ["size", "long", "code", "Code", "folder_day"]
    assert_rows(
        table_df.select([field_value(table_df, name) for name in field_names]),
        [
            (1.0, str(2**53 + 1), "7", None, None),
            (2.5, "0.5", "T", "false", "own"),
            (3.5, None, "U", None, None),
        ],
    )
    assert (
        sum(file.endswith("/2024/10/03/a.parquet") for file in table_df.inputFiles())
        == 1
    )
