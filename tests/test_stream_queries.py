"""Tests comparing the streaming job's queries with a plain Python reference implementation."""

from collections import Counter
from datetime import date

from orderloom.queries import stream
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.rows import read_rows


def expected_failures(data_dir):
    return [
        record
        | {"item_identifier": record["sequence_number"] or "unknown"}
        | {"failed_at": record["delivered_at"]}
        for record in plain.read_stream_records(data_dir)
        if record["payload"] is None
    ]


def test_valid_records_are_enriched(spark, data_dir):
    assert_rows(
        stream.stream_enriched_orders(spark, data_dir),
        plain.read_valid_records(data_dir),
    )


def test_invalid_records_are_dead_lettered(spark, data_dir):
    dead_letters = stream.stream_dead_letters(spark, data_dir)
    assert_rows(dead_letters.drop("error"), expected_failures(data_dir))
    assert all(row.error for row in dead_letters.collect())


def test_retry_list_contains_each_failed_record_once(spark, data_dir):
    expected = [
        (
            item_id,
            len(attempts),
            min(a["failed_at"] for a in attempts),
            max(a["failed_at"] for a in attempts),
        )
        for item_id, attempts in plain.group_by(
            expected_failures(data_dir), lambda r: r["item_identifier"]
        ).items()
    ]
    retries = stream.stream_retry_list(spark, data_dir)
    assert_rows(retries.drop("last_error"), expected)
    sorted_failures = sorted(
        expected_failures(data_dir), key=lambda r: (r["batch_id"], r["record_no"])
    )
    latest_failures = {record["item_identifier"]: record for record in sorted_failures}
    for row in retries.collect():
        record = latest_failures[row.item_identifier]
        missing_fields = [
            f for f in ("data", "sequence_number", "partition_key") if record[f] is None
        ]
        assert (
            f"record has no {missing_fields[0]}" if missing_fields else " is not "
        ) in row.last_error


def test_batch_report_includes_every_delivery(spark, data_dir):
    failures_by_batch = plain.group_by(
        expected_failures(data_dir), lambda record: record["batch_id"]
    )
    expected = []
    for batch in read_rows(data_dir, "stream_batches"):
        retry_ids = [
            record["item_identifier"] for record in failures_by_batch[batch["batch_id"]]
        ]
        total = len(batch["records"] or [])
        counts = total - len(retry_ids), len(retry_ids), total
        status = 200 if counts[0] else 500
        expected.append(
            (batch["batch_id"], *counts, status, batch["delivered_at"], retry_ids)
        )
    assert_rows(stream.stream_batch_report(spark, data_dir), expected)


def test_health_metrics_count_calls_and_records_per_hour(spark, data_dir):
    failure_counts = Counter(
        record["batch_id"] for record in expected_failures(data_dir)
    )
    expected = Counter()
    for batch in read_rows(data_dir, "stream_batches"):
        hour = batch["delivered_at"].replace(minute=0, second=0, microsecond=0)
        total = len(batch["records"] or [])
        failed = failure_counts[batch["batch_id"]]
        expected["calls", "function=processor,stack=shop", hour] += 1
        expected["failures", "function=processor,stack=shop", hour] += total == failed
        expected["records_in", "stack=shop", hour] += total
        expected["records_failed", "stack=shop", hour] += failed
    metrics = stream.stream_health_metrics(spark, data_dir)
    sums = metrics.select("metric_name", "dims", "period_start", "sum_value")
    assert_rows(sums, [(*metric_key, value) for metric_key, value in expected.items()])


def test_keyed_table_contains_latest_record_per_order(spark, data_dir):
    expected = [
        record
        | {"customer_id": plain.as_text(record["payload"].get("customer_id"))}
        | {"total_amount": plain.multiply_to_cents(record["total_amount"])}
        for record in plain.read_latest_records(data_dir)
    ]
    assert_rows(stream.stream_order_job(spark, data_dir), expected)


def test_valid_records_are_written_to_both_landing_zones(spark, data_dir):
    format_date_key = "{order_year}/{order_month:02}/{order_day:02}".format_map
    expected = [
        {
            "date_key": key,
            "array_records": len(records),
            "line_records": len(records),
            "distinct_orders": len({r["order_id"] for r in records} - {None}),
            "amount_sum": sum(r["total_amount"] or 0 for r in records),
            "payload_fields": sum(len(r["payload"]) for r in records),
        }
        for key, records in plain.group_by(
            plain.read_valid_records(data_dir), format_date_key
        ).items()
    ]
    assert_rows(stream.stream_lake_landing(spark, data_dir), expected)


def test_batch_job_summarises_stream_output(spark, data_dir):
    landed_orders = [
        order | {"sequence_number": record["sequence_number"]}
        for record in plain.read_valid_records(data_dir)
        if (order := plain.parse_order(record["payload"]))
    ]
    expected = [
        {
            "order_day": day,
            "total_orders": len(orders),
            "unique_customers": len({order["customer_id"] for order in orders}),
            "total_revenue": sum(order["total_amount"] for order in orders),
            "high_value_orders": sum(order["total_amount"] >= 500 for order in orders),
        }
        for day, orders in plain.group_by(
            plain.get_latest_valid_orders(landed_orders), plain.day_of
        ).items()
    ]
    assert_rows(stream.stream_to_summary_job(spark, data_dir), expected)


def test_sql_over_crawled_zone_includes_all_landed_records(spark, data_dir):
    def get_group_key(r):
        return (
            date(r["order_year"], r["order_month"], r["order_day"]),
            r["customer_segment"],
        )

    expected = [
        (
            *key,
            len(records),
            len({r["order_id"] for r in records} - {None}),
            sum(r["total_amount"] or 0 for r in records),
            sum(r["payload"].get("quantity") is not None for r in records),
            sum(r["payload"].get("gift_wrap") is not None for r in records),
        )
        for key, records in plain.group_by(
            plain.read_valid_records(data_dir), get_group_key
        ).items()
    ]
    assert_rows(stream.stream_to_sql_job(spark, data_dir), expected)


def test_live_reads_merge_snapshot_with_stream_updates(spark, data_dir):
    string_fields = ["customer_id", "product_name", "order_date"]
    orders = {order["order_id"]: order for order in read_rows(data_dir, "order_store")}
    for update in plain.read_latest_records(data_dir):
        existing = orders.get(update["order_id"])
        if (
            not existing
            or int(update["sequence_number"]) >= existing["sequence_number"]
        ):
            fields = {
                name: plain.as_text(update["payload"].get(name))
                for name in string_fields
            }
            fields["total_amount"] = plain.multiply_to_cents(update["total_amount"])
            orders[update["order_id"]] = update | fields
    items = [
        item | {"sequence_number": str(item["sequence_number"])}
        for item in orders.values()
    ]
    indexes = {
        "order": plain.group_by(items, lambda item: item["order_id"]),
        "customer_orders": plain.group_by(items, lambda item: item["customer_id"]),
    }
    requests = read_rows(data_dir, "lookup_requests")
    request_counts = Counter(
        (request["request_kind"], request["lookup_key"]) for request in requests
    )

    result = stream.live_order_reads(spark, data_dir)
    expected = [
        dict.fromkeys(result.columns)
        | {"request_kind": kind, "lookup_key": key, "request_count": count}
        | item
        for (kind, key), count in request_counts.items()
        if kind in indexes
        for item in (key is not None and indexes[kind].get(key)) or [{}]
    ]
    assert_rows(result, expected)
