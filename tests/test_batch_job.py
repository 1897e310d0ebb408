"""Integration tests for the batch job using files on disk. Malformed lines are synthetic."""

import uuid
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators import joins
from orderloom.operators.enrich import PROCESSED_COLUMNS, process_orders
from orderloom.operators.quality import current_orders
from orderloom.operators.summaries import SUMMARIES
from orderloom.plans import batch_etl
from orderloom.plans.batch_etl import BatchJob
from orderloom.session import cached
from orderloom.sources import lake
from tests.support.compare import assert_rows
from tests.support.rows import make_event, make_df, make_order_json, write_lines

NOW = datetime(2025, 2, 15, 1, 2, 3)


@pytest.fixture
def job(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    return BatchJob(
        spark, "nightly", f"shop_{uuid.uuid4().hex}", raw_dir, output_dir, lambda: NOW
    )


def version(order_id, sequence_number, day, total=90.0):
    fields = {"order_id": order_id, "product_name": order_id, "total_amount": total}
    return make_order_json(
        **fields, sequence_number=sequence_number, order_date=f"2024-11-{day:02}"
    )


def test_run_writes_all_outputs(job, tmp_path):
    mistyped = make_order_json(price="19.90")
    write_lines(
        tmp_path / "raw/2024/11/01/a.json",
        f"[{version('a', '9', 1)}, 404, {version('a', '10', 2, 100)}, {version('b', '3', 2, 100)}]",
        version("b", "4", 2, total=0),
        mistyped,
    )
    write_lines(
        tmp_path / "raw/2024/11/03/b.jsonl",
        version("c", None, 3, 50),
        make_order_json(order_id="d", order_date="soon"),
        make_order_json(order_id="e", without=["customer_id"]),
        "{oops",
    )
    job.run()

    orders = job.published_orders()
    assert sorted(orders.columns) == sorted(PROCESSED_COLUMNS)
    batch_id = "nightly_20250215_010203"
    assert_rows(
        orders.select("order_id", "order_day", "etl_batch_id"),
        [("a", 2, batch_id), ("b", 2, batch_id), ("c", 3, batch_id)],
    )
    assert_rows(
        job.output.quarantine().select("reason", "record_text"),
        [("not_object", "404"), ("mistyped", mistyped), ("not_json", "{oops")],
    )
    assert all(
        "/raw/2024/11/0" in row.file_path for row in job.output.quarantine().collect()
    )
    assert_rows(
        job.output.run_metrics(),
        [("nightly", NOW, 10, 3, 3, 2, 1, 1, 1, 3, 250.0, NOW)],
    )

    files = {name: job.output.read_summary(name).inputFiles() for name in SUMMARIES}
    assert all(len(paths) == 1 for paths in files.values())
    ranking = pq.ParquetFile(
        files["product_performance"][0].removeprefix("file:")
    ).read()
    assert ranking["revenue_rank"].to_pylist() == [1, 1, 2]


@pytest.mark.parametrize("lines", [None, [], ["", "  ", "[]"]])
def test_run_without_records_writes_nothing(job, tmp_path, lines):
    if lines is not None:
        write_lines(tmp_path / "raw/2024/11/01/a.json", *lines)
    job.run()
    assert not (tmp_path / "out").exists()
    assert job.published_orders().isEmpty()


def test_refresh_upserts_across_partitions_and_recovers_from_failure(
    job, tmp_path, monkeypatch
):
    def assert_order_days(**expected_days):
        assert_rows(
            job.published_orders().select("order_id", "order_day"),
            expected_days.items(),
        )
        summary = job.output.read_summary("daily_summary").select(
            "order_day", "total_orders"
        )
        order_days = list(expected_days.values())
        assert_rows(summary, {(day, order_days.count(day)) for day in order_days})

    initial_lines = [
        version("moved", "9", 1),
        version("kept", "10", 2),
        version("bare", None, 3),
    ]
    write_lines(tmp_path / "raw/2024/11/01/first.json", *initial_lines)
    job.refresh()
    assert not (tmp_path / "out/quarantine").exists()
    unchanged_files = job.output.processed().read([(2024, 11, 2)]).inputFiles()

    late_lines = [
        version("moved", "10", 4),
        version("kept", "9", 5),
        version("bare", "1", 4),
        "{oops",
    ]
    write_lines(
        tmp_path / "raw/2024/11/01/late.json", *late_lines, version("new", "2", 3)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(BatchJob, "publish")
        job.refresh()
    assert_order_days(moved=1, kept=2, bare=3)

    job.refresh()
    assert_order_days(moved=4, kept=2, bare=4, new=3)
    assert job.output.processed().read([(2024, 11, 2)]).inputFiles() == unchanged_files
    assert [row.file_path[-9:] for row in job.output.quarantine().collect()] == [
        "late.json"
    ]

    version_before = job.output.processed().version
    job.refresh()
    assert job.output.processed().version == version_before
    assert_rows(job.output.run_metrics().select("raw_records"), [(3,), (5,)])


@pytest.mark.parametrize(
    ("owner", "step", "was_stored"),
    [
        (batch_etl, "_merge", False),
        (lake, "write_quarantine", False),
        (BatchJob, "publish", True),
    ],
)
def test_retry_rereads_files_only_if_records_were_not_stored(
    job, tmp_path, monkeypatch, owner, step, was_stored
):
    write_lines(tmp_path / "raw/first.json", version("a", "1", 1))
    job.refresh()
    late_lines = [
        version("a", "2", 2),
        version("a", "2", 2),
        version(None, "3", 2),
        "{oops",
        "{oops",
        "",
    ]
    write_lines(tmp_path / "raw/late.json", *late_lines)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        job.refresh()

    if was_stored:
        monkeypatch.delattr(batch_etl, "parse_records")
    job.refresh()
    assert_rows(job.published_orders().select("order_id", "order_day"), [("a", 2)])
    assert_rows(job.output.read_summary("daily_summary").select("order_day"), [(2,)])
    assert_rows(job.output.quarantine().select("record_text"), [("{oops",)] * 2)
    expected_metrics = [(1, 1, 0, 0, 0, 0, 1, 1, 90.0), (5, 1, 2, 1, 1, 0, 1, 1, 90.0)]
    assert_rows(
        job.output.run_metrics(),
        [("nightly", NOW, *run, NOW) for run in expected_metrics],
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_merge_compares_versions_without_caching_full_rows(
    job, tmp_path, monkeypatch, broadcast_bytes
):
    cached_columns = set()

    def cache_spy(df):
        cached_columns.update(df.columns)
        return cached(df)

    monkeypatch.setattr(batch_etl, "cached", cache_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    updated = {"later": ("9", "10"), "numbered": (None, "1"), "": ("1", "2")}
    unchanged = {
        "earlier": ("10", "9"),
        "tie": ("5", "5"),
        "bare": (None, None),
        "lost": ("1", None),
    }
    for day in (1, 2):
        lines = [
            version(order_id, seqs[day - 1], day)
            for order_id, seqs in (updated | unchanged).items()
        ]
        write_lines(
            tmp_path / f"raw/{day}.json",
            *lines,
            *lines,
            version(f"new{day}", None, day),
        )
        job.refresh()

    expected_days = dict.fromkeys([*unchanged, "new1"], 1) | dict.fromkeys(
        [*updated, "new2"], 2
    )
    assert_rows(
        job.published_orders().select("order_id", "order_day"), expected_days.items()
    )
    assert "order_id" in cached_columns and "product_name" not in cached_columns


def test_missing_optional_columns_are_skipped(spark):
    optional = [
        "is_returning_customer",
        "shipping_method",
        "referral_source",
        "promo_code_used",
    ]
    events = make_df(
        spark, "order_events", [make_event(1, quantity=2.5, total_amount=100.0)]
    )
    orders = process_orders(current_orders(events.drop(*optional)), "nightly", NOW)
    assert orders.columns == [
        name for name in PROCESSED_COLUMNS if name not in optional
    ]
    assert_rows(orders.select("quantity", "revenue_per_item"), [(2, 40.0)])
