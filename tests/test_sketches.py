"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, when

from orderloom.operators import sketches
from orderloom.queries import customers, feed, monitoring, sales
from tests.support import plain
from tests.support.compare import run_sql
from tests.support.rows import BASE_TIME, read_rows


def assert_quantiles(values, estimates):
    values = sorted(values)
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
        assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


def test_unique_customers(spark, data_dir):
    buyers = defaultdict(list)
    for order in plain.read_feed_orders(data_dir):
        day = plain.day_of(order)
        for period in (
            ("day", day),
            ("week", plain.week_start(day)),
            ("month", day.replace(day=1)),
        ):
            buyers[*period, False, order["category"]].append(order["customer_id"])
            buyers[*period, True, None].append(order["customer_id"])
    rows = customers.approx_unique_customers(spark, data_dir).collect()
    assert len(rows) == len(buyers)
    for row in rows:
        assert row.order_count == len(buyers[row[:4]])
        assert row.approx_customers == pytest.approx(
            len(set(buyers[row[:4]])), rel=0.02
        )


def test_order_value_quantiles(spark, data_dir):
    groups = plain.group_by(
        plain.read_feed_orders(data_dir),
        lambda o: (o["category"], plain.day_of(o).replace(day=1)),
    )
    rows = sales.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        totals = [order["total_amount"] for order in groups[row[:2]]]
        assert row.order_count == len(totals)
        assert_quantiles(totals, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})


def test_metric_percentiles(spark, data_dir):
    _, hourly_rows = run_sql(
        data_dir,
        """SELECT metric_namespace, metric_name, dims, date_trunc('hour', ts), list(metric_value)
        FROM $points WHERE metric_name IN ('run_ms', 'lag_ms') GROUP BY ALL""",
    )
    values = {hourly_row[:4]: hourly_row[4] for hourly_row in hourly_rows}
    rows = monitoring.approx_metric_percentiles(spark, data_dir).collect()
    assert len(rows) == len(values)
    for row in rows:
        assert (row.point_count, row.max_value) == (
            len(values[row[:4]]),
            max(values[row[:4]]),
        )
        assert_quantiles(values[row[:4]], {0.5: row.p50, 0.95: row.p95, 0.99: row.p99})


def test_hot_partition_keys(spark, data_dir):
    events = [
        row
        for row in read_rows(data_dir, "order_events")
        if row["customer_id"] is not None
    ]
    keys = [
        (plain.week_start(row["arrived_at"].date()), row["customer_id"])
        for row in events
    ]
    key_counts = Counter(keys)
    weekly_counts = Counter(week for week, _ in keys)
    rows = feed.approx_hot_partition_keys(spark, data_dir).collect()
    assert {
        key for key, n in key_counts.items() if n >= weekly_counts[key[0]] / 100
    } <= {r[:2] for r in rows}
    for row in rows:
        assert row.week_events == weekly_counts[row.week_start]
        assert (
            abs(row.approx_events - key_counts[row[:2]])
            <= row.week_events / 200
            <= key_counts[row[:2]]
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    customer_id = when(row_id % 100 == 0, "hot").when(row_id % 250 == 1, "warm")
    events_df = spark.range(400_000).select(
        customer_id.otherwise(row_id.cast("string")).alias("customer_id"),
        (row_id % 3).cast("string").alias("category"),
        lit(BASE_TIME).alias("arrived_at"),
        lit(BASE_TIME).alias("order_timestamp"),
    )
    (hot_key,) = sketches.hot_partition_keys(events_df).collect()
    assert hot_key.customer_id == "hot" and hot_key.approx_events == pytest.approx(
        4000, abs=200
    )

    daily_sketches_df = sketches.daily_customer_sketches(events_df)
    assert daily_sketches_df.agg(F.max(length("customers"))).first()[0] < 33_000
    total_row = sketches.unique_customers(daily_sketches_df).filter("is_total").first()
    assert total_row.approx_customers == pytest.approx(394_402, rel=0.02)
