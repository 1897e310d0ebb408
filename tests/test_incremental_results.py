"""Incremental processing with restarts produces the same results as a single batch run.

The edge-case tables are unordered, so every batch contains late-arriving rows, duplicates and
superseded versions.
"""

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.plans.dashboard import Dashboard
from orderloom.plans.keyed_tables import CustomerTable, OrderTable
from orderloom.queries import keyed, monitoring, sales, stream
from orderloom.schemas import INPUT_TABLES
from orderloom.sources.keyed import KeyedTable
from orderloom.sources.streams import read_file_stream
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import VersionedTable
from orderloom.streaming.live_metrics import LiveAlarms, LiveRollup
from orderloom.streaming.live_sales import CustomerTotals, HourlySales
from orderloom.streaming.replays import start_deduplication
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.rows import add_file, make_event, make_df, read_rows


def split_into_batches(folder, table):
    rows = read_rows(folder, table)
    return [rows[offset::3] for offset in range(3)]


class StreamHarness:
    """Manage a stream's source directory and checkpoint. Each ``run`` restarts the query."""

    def __init__(self, spark, folder, table, start):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.start = start

    def run(self, rows):
        add_file(self.folder / "source", self.table, rows)
        source_df = read_file_stream(
            self.spark, f"{self.folder}/source", INPUT_TABLES[self.table]
        )
        self.start(source_df, f"{self.folder}/checkpoint").awaitTermination()

    def run_in_pieces(self, data_dir, monkeypatch, fail_after_upsert):
        """Run three batches; the second fails at its first upsert and is replayed on restart."""
        original_upsert = KeyedTable.upsert

        def failing_upsert(*args, **kwargs):
            if fail_after_upsert:
                original_upsert(*args, **kwargs)
            raise OSError("lost")

        first, second, third = split_into_batches(data_dir, self.table)
        self.run(first)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(KeyedTable, "upsert", failing_upsert)
            self.run(second)
        self.run(third)


@pytest.mark.parametrize(
    ("kind", "table", "query", "dies_after_upsert"),
    [
        (HourlySales, "order_events", stream.stream_hourly_sales, False),
        (CustomerTotals, "order_events", stream.stream_customer_totals, True),
        (LiveRollup, "metric_points", monitoring.stream_metric_rollup, True),
    ],
)
def test_streaming_aggregates_match_sql_after_recovery(
    spark, awkward_dir, tmp_path, monkeypatch, kind, table, query, dies_after_upsert
):
    output_path = str(tmp_path / "out")
    harness = StreamHarness(
        spark, tmp_path, table, lambda *args: kind(spark, output_path).start(*args)
    )
    harness.run_in_pieces(awkward_dir, monkeypatch, dies_after_upsert)
    assert_matches_sql(kind(spark, output_path).read(), query, awkward_dir)


def test_alarm_changes_match_sql_after_recovery(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "out")
    rules_df = read_table(spark, awkward_dir, "alarm_rules")

    def start_query(points_df, checkpoint):
        return LiveAlarms(spark, output_path).start(points_df, rules_df, checkpoint)

    StreamHarness(spark, tmp_path, "metric_points", start_query).run_in_pieces(
        awkward_dir, monkeypatch, True
    )
    changes_df = LiveAlarms(spark, output_path).read()
    assert_matches_sql(changes_df, monitoring.stream_alarm_changes, awkward_dir)


def test_alarm_changes_handle_late_arriving_points(spark, awkward_dir, tmp_path):
    live_alarms = LiveAlarms(spark, f"{tmp_path}/out")
    rules_df = read_table(spark, awkward_dir, "alarm_rules")
    harness = StreamHarness(
        spark,
        tmp_path,
        "metric_points",
        lambda df, checkpoint: live_alarms.start(df, rules_df, checkpoint),
    )
    points = sorted(
        read_rows(awkward_dir, "metric_points"), key=lambda point: point["ts"]
    )
    gap_index = sum(point["ts"].hour == 21 for point in points)
    late_slice = slice(gap_index + 200, gap_index + 230)
    harness.run(points[:300])
    harness.run(points[300:gap_index])
    harness.run(points[gap_index : late_slice.start] + points[late_slice.stop :])
    harness.run(points[late_slice])
    harness.run([])
    assert_matches_sql(live_alarms.read(), monitoring.stream_alarm_changes, awkward_dir)


def test_customer_is_removed_when_only_order_is_reassigned(spark, tmp_path):
    totals = CustomerTotals(spark, str(tmp_path / "out"))
    harness = StreamHarness(spark, tmp_path, "order_events", totals.start)
    harness.run(
        [
            make_event(1, order_id="o", customer_id="before", total_amount=1e15),
            make_event(2),
        ]
    )
    harness.run([make_event(3, order_id="o", total_amount=0.01)])
    assert_rows(totals.read().select("customer_id", "total_spent"), [("cust_1", 90.01)])


def test_deduplicates_events_across_restarts(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "out")
    harness = StreamHarness(
        spark,
        tmp_path,
        "order_events",
        lambda df, checkpoint: start_deduplication(df, output_path, checkpoint),
    )
    for batch in split_into_batches(awkward_dir, "order_events"):
        harness.run(batch)
    unique_events = {
        row["sequence_number"]: row for row in read_rows(awkward_dir, "order_events")
    }
    assert_rows(spark.read.parquet(output_path), unique_events.values())


def test_dashboard_recovers_from_failed_refresh(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def refresh(rows):
        Dashboard(spark, str(tmp_path)).refresh(make_df(spark, "order_events", rows))

    first, second, third = split_into_batches(awkward_dir, "order_events")
    refresh(first)
    rows_before_failure = Dashboard(spark, str(tmp_path)).charts().collect()
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "replace")
        refresh(second)
    assert_rows(Dashboard(spark, str(tmp_path)).charts(), rows_before_failure)
    refresh(first + third)
    charts_df = Dashboard(spark, str(tmp_path)).charts()
    assert_matches_sql(charts_df, sales.dashboard_refresh_job, awkward_dir)


@pytest.mark.parametrize(
    ("kind", "store", "changes", "query"),
    [
        (OrderTable, "order_store", "order_events", keyed.upsert_orders),
        (CustomerTable, "customer_store", "profile_writes", keyed.upsert_customers),
    ],
)
def test_keyed_tables_merge_reordered_and_replayed_batches(
    spark, awkward_dir, tmp_path, kind, store, changes, query
):
    first, second, third = split_into_batches(awkward_dir, changes)
    for batch in (third, first, second + third):
        table = kind(spark, str(tmp_path))
        table.start_from(read_table(spark, awkward_dir, store))
        table.merge(make_df(spark, changes, batch))
    assert_matches_sql(table.read().drop("write_id"), query, awkward_dir)
