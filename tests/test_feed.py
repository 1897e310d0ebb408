"""Tests for order feed generation, publishing and profiling, and keyed table lookups and checks."""

import json
import re
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq

from orderloom.operators.keyed import LOYALTY_TIERS, lookup
from orderloom.plans.keyed_tables import CustomerTable
from orderloom.plans.publish import publish_orders
from orderloom.queries import feed, keyed, sales
from orderloom.schemas import DOUBLE, LONG, ORDER_FIELDS
from orderloom.session import overridden
from orderloom.sources.streams import write_order_stream
from orderloom.sources.synthetic import CHOICES, RANGES, synthesize_orders
from tests.support import plain
from tests.support.compare import assert_rows, run_sql
from tests.support.rows import BASE_TIME, make_event, make_df, read_rows


def expected_amounts(order):
    amounts = plain.compute_amounts(
        order["price"], order["quantity"], order["discount_percentage"]
    )
    return dict(zip(("subtotal", "discount_amount", "total_amount"), amounts))


def test_published_messages_contain_repriced_orders(spark, data_dir):
    expected = {
        row["sequence_number"]: row
        | expected_amounts(row)
        | {"partition_key": row["customer_id"], "field_count": 23}
        for row in read_rows(data_dir, "order_events")
        if row["customer_id"] is not None
    }
    messages = feed.order_publish_job(spark, data_dir)
    assert_rows(messages.drop("payload"), expected.values())
    for message in messages.collect():
        order = {name: expected[message.sequence_number][name] for name in ORDER_FIELDS}
        expected_payload = {
            k: float(v) if isinstance(v, Decimal) else v for k, v in order.items()
        }
        assert json.loads(message.payload) == expected_payload


def test_hot_key_is_published_in_order_across_multiple_files(spark, tmp_path):
    rows = [
        make_event(n, customer_id="guest" if n % 4 else "other", customer_age=n)
        for n in range(400)
    ]
    events = make_df(
        spark,
        "order_events",
        [*reversed(rows), rows[0], make_event(400, customer_id=None)],
    )
    customers = CustomerTable(spark, str(tmp_path / "customers"))
    sink = partial(write_order_stream, sink=str(tmp_path / "messages"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert publish_orders(events, sink, customers) == (400, 1)

    files = [
        pq.read_table(f).to_pylist()
        for f in sorted(tmp_path.glob("messages/*.parquet"))
    ]
    published = [
        (message["partition_key"], message["sequence_number"])
        for f in files
        for message in f
    ]
    assert published == sorted(
        (row["customer_id"], row["sequence_number"]) for row in rows
    )
    assert max(map(len, files)) < 100
    assert_rows(
        customers.profiles().select("customer_id", "age"),
        [("guest", 399), ("other", 396)],
    )


def test_profiles_use_latest_event_per_customer(spark, data_dir):
    rows = sorted(
        read_rows(data_dir, "order_events"), key=lambda row: row["sequence_number"]
    )
    expected = []
    for customer_id, row in {
        row["customer_id"]: row for row in rows if row["customer_id"]
    }.items():
        age = row["customer_age"]
        arrived_at = row["arrived_at"].isoformat(timespec="microseconds")
        age = int(age) if age is not None and age < 2**31 else None
        email = f"{customer_id}@example.com"
        expected.append(
            (
                customer_id,
                age,
                row["customer_location"],
                arrived_at,
                email,
                0,
                arrived_at,
            )
        )
    profiles = keyed.profiles_from_orders(spark, data_dir)
    assert_rows(profiles.drop("loyalty_tier"), expected)
    assert {row.loyalty_tier for row in profiles.collect()} <= set(LOYALTY_TIERS)
    assert_rows(keyed.profiles_from_orders(spark, data_dir), profiles.collect())


def test_field_profile_computes_monthly_statistics(spark, data_dir):
    events = read_rows(data_dir, "order_events")
    events_by_month = plain.group_by(
        events, lambda row: row["arrived_at"].date().replace(day=1)
    )
    expected = []
    for month, rows in events_by_month.items():
        for name, dtype in ORDER_FIELDS.items():
            values = [row[name] for row in rows if row[name] is not None]
            numeric_values = values if dtype in (DOUBLE, LONG) else []
            counts = len(rows), len(rows) - len(values), len(set(values))
            min_max = min(numeric_values, default=None), max(
                numeric_values, default=None
            )
            expected.append((month, name, *counts, *min_max))
    assert_rows(feed.order_field_profile(spark, data_dir), expected)


def test_table_check_returns_item_count_and_first_item(spark, data_dir):
    checks = {
        row.table_name: row
        for row in keyed.keyed_table_check(spark, data_dir).collect()
    }
    for name, table in {
        "orders": "$order_table",
        "customers": "$customer_table",
    }.items():
        columns, rows = run_sql(data_dir, f"SELECT * FROM {table} ORDER BY 1")
        assert checks[name][1:3] == (len(rows), rows[0][0] if rows else None)
        expected_item = json.dumps(
            dict(zip(columns, rows[0])) if rows else None, default=float
        )
        assert json.loads(checks[name].sample_item or "null") == json.loads(
            expected_item
        )


def test_lookup_matches_keys_exactly(spark):
    events = make_df(
        spark, "order_events", [make_event(1), make_event(2), make_event(3)]
    )
    assert_rows(
        lookup(events, "order_id", ["o1", "O2", "o3 "]).select("order_id"), [("o1",)]
    )


def test_heatmap_grid_has_a_cell_for_every_hour(spark, data_dir):
    by_weekday = plain.group_by(
        plain.read_feed_orders(data_dir), lambda o: o["at"].isoweekday() % 7 + 1
    )
    expected = [
        (
            weekday,
            *[
                sum(o["total_amount"] for o in orders if o["at"].hour == h)
                for h in range(24)
            ],
        )
        for weekday, orders in by_weekday.items()
    ]
    assert_rows(sales.sales_heatmap_grid(spark, data_dir), expected)


def test_synthetic_orders_are_valid_and_cover_value_domains(spark):
    orders = [
        row.asDict() for row in synthesize_orders(spark, 3000, 1, BASE_TIME).collect()
    ]
    assert len(plain.get_latest_valid_orders(orders)) == 3000
    for name, values in CHOICES.items():
        assert {order[name] for order in orders} == set(values)
    for name in ("customer_age", "quantity", "items_viewed", "estimated_delivery_days"):
        low, high = RANGES[name]
        assert {order[name] for order in orders} == set(range(low, high + 1))
    for order in orders:
        assert re.fullmatch(r"\w{8}-\w{4}-4\w{3}-a\w{3}-\w{12}", order["order_id"])
        assert re.fullmatch(r"cust_[1-9]\d{3}", order["customer_id"])
        assert (
            timedelta(0)
            <= BASE_TIME - plain.parse_date(order["order_date"])
            < timedelta(8)
        )
        assert all(
            order[name] == float(amount)
            for name, amount in expected_amounts(order).items()
        )


def test_synthetic_orders_depend_on_seed_but_not_batch_boundaries(spark):
    orders = synthesize_orders(spark, 50, 1, BASE_TIME).collect()
    assert (
        synthesize_orders(spark, 20, 1, BASE_TIME, first_sequence=30).collect()
        == orders[30:]
    )
    assert not set(synthesize_orders(spark, 50, 2, BASE_TIME).collect()) & set(orders)


def test_publish_is_idempotent_and_preserves_order_across_batches(spark, tmp_path):
    customers = CustomerTable(spark, str(tmp_path / "customers"))
    sink = partial(write_order_stream, sink=str(tmp_path / "messages"))
    for sequence_number in (8, 9, 9, 10):
        publish_orders(
            make_df(spark, "order_events", [make_event(sequence_number)]),
            sink,
            customers,
        )
    tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("messages/*.parquet"))
    ]
    assert [n for table in tables for n in table["sequence_number"].to_pylist()] == [
        8,
        9,
        10,
    ]
