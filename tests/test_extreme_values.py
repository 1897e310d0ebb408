"""Overflow and precision tests using synthetic orders with very large amounts and quantities."""

from datetime import date

import pytest

from orderloom.plans.dashboard import Dashboard
from orderloom.queries import sales, stream
from tests.support.compare import assert_rows
from tests.support.rows import make_event, make_df, write_tables


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    events = [
        make_event(1, total_amount=6e27, quantity=3e9, customer_age=5e9),
        make_event(2, total_amount=6e27, quantity=2.9, customer_age=30.9),
        make_event(
            3,
            total_amount=1e28,
            order_date="2025-01-20",
            category="Kitchen",
            customer_id="c",
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("extreme"), order_events=events)


def test_daily_summary_sums_quantities_beyond_int32(spark, extreme_dir):
    summary = sales.daily_summary(spark, extreme_dir)
    assert_rows(summary.select("total_items_sold"), [(3_000_000_002,), (2,)])


def test_stream_totals_and_forecast_handle_large_amounts(spark, extreme_dir):
    totals = stream.stream_customer_totals(spark, extreme_dir)
    assert_rows(totals.select("total_spent"), [(1.2e28,), (1e28,)])
    forecast = sales.revenue_forecast(spark, extreme_dir).filter("actual_revenue > 0")
    assert_rows(
        forecast.select("forecast_day", "actual_revenue"), [(date(2025, 1, 20), 1e28)]
    )


def test_retracting_large_amount_preserves_small_amounts(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path))

    def refresh_and_get_revenue(*events):
        dashboard.refresh(make_df(spark, "order_events", events))
        return dashboard.charts().filter("chart = 'payment'").first().revenue

    revenue = refresh_and_get_revenue(
        make_event(1, total_amount=1e300), make_event(2, total_amount=5)
    )
    assert revenue == pytest.approx(1e300)
    assert (
        refresh_and_get_revenue(make_event(3, order_id="o1", total_amount=0.25)) == 5.25
    )
