"""Tests that incremental summary updates match a full recomputation from the processed table."""

from datetime import datetime

import pyarrow.parquet as pq

from orderloom.operators import joins, tallies
from orderloom.operators.enrich import INTEGER_COLUMNS, process_orders
from orderloom.operators.quality import current_orders
from orderloom.operators.summaries import SUMMARIES
from orderloom.plans.batch_etl import BatchOutput
from orderloom.session import materialize
from orderloom.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.rows import make_event, make_df


def processed(events):
    orders = process_orders(
        current_orders(events), "nightly", datetime(2025, 2, 1), *INTEGER_COLUMNS
    )
    return materialize(orders)


def test_late_updates_reaggregate_only_from_earliest_changed_day(
    spark, tmp_path, monkeypatch
):
    output = BatchOutput(spark, str(tmp_path))
    table = output.processed()
    original_tally_days = tallies.tally_days
    aggregated_days = []

    def spy_tally_days(recent, earlier):
        aggregated_days.append(sorted({row.order_day for row in recent.collect()}))
        return original_tally_days(recent, earlier)

    def make_order(sequence_number, day, customer, **overrides):
        return make_event(
            sequence_number,
            order_date=f"2024-11-{day:02}",
            customer_id=customer,
            **overrides,
        )

    def overwrite_and_verify(days, *events):
        orders = processed(make_df(spark, "order_events", events))
        table.replace_partitions(orders, [(2024, 11, day) for day in days])
        output.update_summaries(table)
        for name, summary in SUMMARIES.items():
            assert_rows(
                output.read_summary(name), summary.compute(table.read()).collect()
            )

    monkeypatch.setattr(tallies, "tally_days", spy_tally_days)
    null_fields = dict.fromkeys(
        ["product_name", "customer_age", "device_type", "items_viewed"]
    )
    overwrite_and_verify(
        [],
        make_order(1, 1, "a"),
        make_order(2, 2, "b"),
        make_order(3, 2, "c", **null_fields),
        make_order(4, 3, "b"),
    )
    overwrite_and_verify(
        [10],
        make_order(5, 10, "a", quantity=3e9),
        make_order(6, 10, "c", **null_fields),
    )
    overwrite_and_verify(
        [10], make_order(5, 10, "a", total_amount=7.5), make_order(6, 10, "d")
    )
    overwrite_and_verify([2, 11], make_order(2, 11, "e"))
    assert aggregated_days == [[1, 2, 3, 10], [10], [3, 10, 11]]


def test_rollups_match_full_recompute_for_edge_cases_without_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    orders = processed(read_table(spark, awkward_dir, "order_events"))
    before_cutoff = "(order_year * 100 + order_month) < 202412"
    earlier_df = orders.filter(before_cutoff)
    recent_df = orders.filter(f"NOT {before_cutoff}")
    assert not earlier_df.isEmpty() and not recent_df.isEmpty()
    daily_aggregates = tallies.tally_days(earlier_df, orders.limit(0)).union(
        tallies.tally_days(recent_df, earlier_df)
    )
    daily_aggregates = materialize(daily_aggregates)
    for name in tallies.SUMMARY_GROUP_KEYS:
        rollup_df = tallies.rollup_summary(daily_aggregates, name)
        expected_df = SUMMARIES[name].compute(orders)
        assert rollup_df.dtypes == expected_df.dtypes
        assert_rows(rollup_df, expected_df.collect())


def test_summary_sums_share_one_scan_and_keep_null_groups_separate(spark, capsys):
    null_fields = dict.fromkeys(
        ["product_name", "category", "payment_method", "device_type"]
    )
    orders = processed(
        make_df(spark, "order_events", [make_event(1), make_event(2, **null_fields)])
    )
    daily_aggregates = tallies.tally_days(orders, orders.limit(0))
    daily_aggregates.explain()
    assert capsys.readouterr().out.count("FileScan") == 1 + len(
        tallies.SUMMARY_GROUP_KEYS
    )
    for name in tallies.SUMMARY_GROUP_KEYS:
        assert_rows(
            tallies.rollup_summary(daily_aggregates, name),
            SUMMARIES[name].compute(orders).collect(),
        )


def test_new_customers_are_stored_in_separate_files_per_summary(spark, tmp_path):
    output = BatchOutput(spark, str(tmp_path))
    table = output.processed()
    for sequence_number in (1, 2):
        table.append(
            processed(make_df(spark, "order_events", [make_event(sequence_number)]))
        )
    output.update_summaries(table)
    arrow_tables = [
        pq.ParquetFile(file).read()
        for file in (tmp_path / "tallies").rglob("*.parquet")
    ]
    summaries_per_file = [
        {row["summary"] for row in arrow_table.to_pylist() if row["newcomers"]}
        for arrow_table in arrow_tables
    ]
    assert all({name} in summaries_per_file for name in tallies.SUMMARY_GROUP_KEYS)


def test_each_summary_is_written_as_one_sorted_file(spark, sample_dir, tmp_path):
    def read_summary_columns(name, *columns):
        [file] = output.read_summary(name).inputFiles()
        rows = pq.ParquetFile(file.removeprefix("file:")).read().to_pylist()
        return [tuple(row[column] for column in columns) for row in rows]

    output = BatchOutput(spark, str(tmp_path))
    orders = processed(read_table(spark, sample_dir, "order_events"))
    for name in SUMMARIES:
        output.write_summary(name, orders)
    ascending_sort_keys = [
        read_summary_columns("daily_summary", "order_year", "order_month", "order_day"),
        read_summary_columns("hourly_patterns", "order_hour"),
        read_summary_columns("product_performance", "total_revenue")[::-1],
        read_summary_columns("customer_segments", "total_revenue")[::-1],
        read_summary_columns("payment_device_analysis", "transaction_count")[::-1],
    ]
    assert all(
        len(values) > 10 and values == sorted(values) for values in ascending_sort_keys
    )
