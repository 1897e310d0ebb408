"""Partition pruning limits reads for small updates and date ranges, regardless of history size."""

from datetime import date, datetime, timedelta

from orderloom.plans.dashboard import ChartOrders
from orderloom.schemas import INPUT_TABLES
from orderloom.sources.journal import OrderJournal
from orderloom.sources.streams import read_file_stream
from orderloom.streaming.live_sales import CustomerTotals
from tests.support.rows import add_file, make_event, make_df

MONDAY = date(2024, 1, 1)


def test_updating_first_purchase_date_reads_only_old_and_new_weeks(
    spark, tmp_path, monkeypatch
):
    def process_events(*events):
        add_file(tmp_path / "feed", "order_events", events)
        stream_df = read_file_stream(
            spark, f"{tmp_path}/feed", INPUT_TABLES["order_events"]
        )
        totals = CustomerTotals(spark, f"{tmp_path}/totals")
        totals.start(stream_df, f"{tmp_path}/checkpoint").awaitTermination()
        return totals.read().first()

    def entries_spy(journal, weeks=None):
        entries_df = original_entries(journal, weeks)
        row_counts.append(entries_df.count())
        return entries_df

    process_events(
        *[
            make_event(week, order_date=str(MONDAY + timedelta(weeks=week)))
            for week in range(20)
        ]
    )
    original_entries = OrderJournal.entries
    row_counts = []
    monkeypatch.setattr(OrderJournal, "entries", entries_spy)
    customer = process_events(make_event(99, order_id="o0", order_date="2024-03-05"))
    assert (customer.total_purchases, customer.first_purchase_at) == (
        20,
        datetime(2024, 1, 8),
    )
    assert row_counts == [2, 2]


def test_date_range_query_skips_files_outside_range(spark, tmp_path):
    order_dates = [
        "2024-11-30T23:59:59",
        "2024-12-01",
        "2024-12-31T23:59:59",
        "2025-01-01",
    ]
    chart_orders = ChartOrders(spark, str(tmp_path))
    chart_orders.store(
        make_df(
            spark,
            "order_events",
            [make_event(n, order_date=d) for n, d in enumerate(order_dates)],
        )
    )
    out_of_range_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if "order_month=12" not in str(file)
    ]
    for file in out_of_range_files:
        file.write_text("damaged on purpose, so that reading it would fail")
    charts_df = chart_orders.charts(start=date(2024, 12, 1), end=date(2025, 1, 1))
    assert (
        len(out_of_range_files)
        == charts_df.filter("chart = 'payment'").first().order_count
        == 2
    )
