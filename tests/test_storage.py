"""Tests for table and file storage, including failure recovery and idempotent writes."""

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from orderloom.plans.sql_export import export_sql
from orderloom.sources import catalog, journal, keyed
from orderloom.sources.files import SharedPath, append_once, append_parquet
from orderloom.sources.results import read_csv, write_csv
from orderloom.sources.versioned import VersionedTable
from tests.support.awkward import PRODUCT_NAMES
from tests.support.compare import assert_rows


@pytest.fixture
def pairs(spark):
    def make_key_value_df(*rows):
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), ["key", "value"])
        )

    return make_key_value_df


def inject_failure(df):
    return df.withColumn("value", raise_error(col("key").cast("string")).cast("string"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    VersionedTable(spark, str(tmp_path)).replace(pairs((1, "a")))
    with pytest.raises(PySparkException):
        VersionedTable(spark, str(tmp_path)).replace(inject_failure(pairs((2, "b"))))
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), [(1, "a")])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(pairs((1, "a")))
    snapshot_df = table.read()
    table.replace(pairs((2, "b")))
    assert_rows(snapshot_df, [(1, "a")])
    assert_rows(table.read(), [(2, "b")])
    assert_rows(spark.read.parquet(*table.unused_folders()), [(1, "a")])


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(
    spark, tmp_path, pairs
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs((1, "a"), (2, "b"), (3, "c")))
    unchanged_files = table.read([(1,)]).inputFiles()
    table.replace_partitions(pairs((3, "b")), [(2,), (3,)])
    assert_rows(table.read(), [(1, "a"), (3, "b")])
    assert (
        table.read([(1,)]).inputFiles() == unchanged_files and len(unchanged_files) == 1
    )
    assert [Path(directory).name for directory in table.unused_folders()] == [
        "key=2",
        "key=3",
    ]


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path))
    table.append(pairs((1, "a")))
    table.append(pairs((2, "b")).withColumn("note", lit("new")))
    assert_rows(table.read(), [(1, "a", None), (2, "b", "new")])
    with pytest.raises(TypeError, match="value is string"):
        table.append(pairs((3, 3)))


def test_publish_table_reflects_appends_and_new_columns(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path / "it's here"), ["key"])
    table.append(pairs((1, "a")))
    catalog.publish_table(table, "default", "followed")
    assert_rows(spark.table("followed"), [("a", 1)])
    table.append(pairs((1, "b"), (2, "c")).withColumn("note", lit("new")))
    catalog.publish_table(table, "default", "followed")
    assert_rows(
        spark.table("followed"), [("a", None, 1), ("b", "new", 1), ("c", "new", 2)]
    )


def test_publish_table_does_not_drop_managed_table(spark, tmp_path, pairs):
    pairs((9, "mine")).write.saveAsTable("owned")
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs((1, "a")))
    with pytest.raises(ValueError, match="owns its data"):
        catalog.publish_table(table, "default", "owned")
    assert_rows(spark.table("owned"), [(9, "mine")])


@pytest.mark.parametrize("large_write", [0, keyed.LARGE_WRITE_BYTES])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, pairs, monkeypatch, large_write
):
    monkeypatch.setattr(keyed, "LARGE_WRITE_BYTES", large_write)
    monkeypatch.setattr(keyed, "MAX_WRITES", 2)
    table = keyed.KeyedTable(spark, str(tmp_path), ["key"])
    expected = {key: str(key**9) for key in range(3000)}
    table.upsert(pairs(*expected.items()))
    initial_files = set(table.read().inputFiles())
    for step in range(1, 5):
        updates = {0: str(step), step: None}
        table.upsert(pairs(*updates.items()), deleted=pairs((step, ""), (step + 1, "")))
        expected |= updates
        del expected[step + 1]
    assert_rows(table.read(), expected.items())
    assert initial_files <= set(table.read().inputFiles())
    assert_rows(table.read(pairs((4, ""), (5, "")).select("key")), [(4, None)])
    table.compact()
    assert_rows(table.read(), expected.items())


def test_upsert_with_same_commit_marker_is_idempotent(spark, tmp_path, pairs):
    keyed.KeyedTable(spark, str(tmp_path), ["key"]).upsert(pairs((1, "a")), "batch-0")
    reopened_table = keyed.KeyedTable(spark, str(tmp_path), ["key"])
    reopened_table.upsert(pairs((1, "replayed")), "batch-0")
    assert_rows(reopened_table.read(), [(1, "a")])


def test_journal_retracts_superseded_versions_and_ignores_stale_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "MAX_FOLDERS", 1)
    order_journal = journal.OrderJournal(spark, str(tmp_path))

    def record_version(commit_marker, sequence, day):
        version_df = spark.sql(
            f"SELECT 'o' order_id, {sequence} sequence_number, timestamp'{day}' order_timestamp"
        )
        return order_journal.record(version_df, commit_marker).select(
            "sequence_number", journal.SIGN
        )

    assert_rows(record_version("a", 5, "2024-10-01"), [(5, 1)])
    assert_rows(record_version("b", 7, "2024-12-01"), [(5, -1), (7, 1)])
    assert_rows(record_version("b", 7, "2024-12-01"), [(5, -1), (7, 1)])
    assert_rows(record_version("c", 6, "2024-10-01"), [])
    assert_rows(record_version("d", 8, "2024-10-01"), [(7, -1), (8, 1)])
    assert_rows(
        journal.active_entries(order_journal.entries()).select("sequence_number"),
        [(8,)],
    )


def test_append_is_idempotent_per_write_id(spark, tmp_path, pairs):
    output_dir = str(tmp_path)
    with pytest.raises(PySparkException):
        append_parquet(inject_failure(pairs((1, "a"))), output_dir, "first")
    for write_id in ("first", "first", "second"):
        append_parquet(pairs((1, write_id)), output_dir, write_id)
    assert_rows(spark.read.parquet(output_dir), [(1, "first"), (1, "second")])


def test_append_retry_completes_interrupted_file_moves(
    spark, tmp_path, pairs, monkeypatch
):
    writer = pairs((1, "a"), (2, "b")).write.partitionBy("key")
    original_move_to = SharedPath.move_to

    def fail_on_second_partition(path, target):
        if str(path).endswith("key=2"):
            raise OSError("lost")
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(SharedPath, "move_to", fail_on_second_partition)
        append_once(spark, writer, str(tmp_path), "only")
    append_once(spark, writer, str(tmp_path), "only")
    assert_rows(spark.read.parquet(str(tmp_path)), [("a", 1), ("b", 2)])


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path, pairs
):
    values = [
        *PRODUCT_NAMES,
        None,
        '"',
        '""',
        '\\"',
        "\r",
        "a\rb",
        "\n",
        "\t",
        " ",
        "null",
        "x" * 50_000,
    ]
    rows = [(key, value) for key in values for value in (key, None)]
    df = pairs(*rows).coalesce(1)
    output_dir = tmp_path / "result"
    write_csv(df, str(output_dir))
    assert_rows(read_csv(spark, str(output_dir), df.schema), rows)

    with next(output_dir.glob("*.csv")).open(newline="") as file:
        header, *csv_rows = csv.reader(file)
    assert header == ["key", "value"]
    assert csv_rows == [[value or "" for value in row] for row in rows]


@pytest.mark.parametrize(
    ("statement", "columns", "rows"),
    [
        (
            "SELECT * FROM VALUES (NULL), (''), ('a') AS t(x)",
            ["x"],
            [(None,), ("",), ("a",)],
        ),
        (
            "SELECT 1 AS n, 2 AS N, array(3) AS `a.b`",
            ["n", "N_2", "a.b"],
            [(1, 2, "[3]")],
        ),
        ("SELECT id FROM range(0)", ["id"], []),
    ],
)
def test_export_sql_handles_edge_case_results(
    spark, tmp_path, statement, columns, rows
):
    export = export_sql(spark, statement, str(tmp_path))
    assert export.rows.columns == columns
    assert_rows(export.rows, rows)
