"""Validate the raw zone queries against Python's built-in JSON parser."""

import json
from collections import Counter

from orderloom.queries import lake
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.rows import read_rows


def test_scan_returns_all_well_formed_records(spark, data_dir):
    expected = [
        record | record["order"]
        for record in plain.raw_records(data_dir)
        if record["order"]
    ]
    assert_rows(lake.raw_order_scan(spark, data_dir), expected)


def test_quarantine_contains_all_corrupt_records_with_raw_text(spark, data_dir):
    corrupt_records = [
        record for record in plain.raw_records(data_dir) if record["reason"]
    ]
    quarantine_df = lake.corrupt_record_quarantine(spark, data_dir)
    assert_rows(quarantine_df.drop("record_text"), corrupt_records)

    text_by_position = {row[:3]: row.record_text for row in quarantine_df.collect()}
    for record in corrupt_records:
        text = text_by_position[
            record["file_path"], record["line_no"], record["element_no"]
        ]
        if record["element_no"]:
            assert json.loads(text) == record["value"]
        else:
            assert text == record["line_text"]


def test_run_metrics_account_for_every_record(spark, data_dir):
    records = list(plain.raw_records(data_dir))
    parsed = [record["order"] for record in records if record["order"]]
    deduplicated = plain.deduplicate_orders(parsed)
    processed = plain.get_latest_valid_orders(parsed)
    filtered_count = sum(not plain.has_valid_values(order) for order in deduplicated)
    expected = {
        "job_name": "orders_etl",
        "raw_records": len(records),
        "processed_records": len(processed),
        "corrupt_records": len(records) - len(parsed),
        "duplicate_records": len(parsed) - len(deduplicated),
        "filtered_records": filtered_count,
        "bad_timestamp_records": len(deduplicated) - len(processed) - filtered_count,
        "unique_customers": len({order["customer_id"] for order in processed}),
        "unique_products": len({order["product_name"] for order in processed}),
        "total_revenue": sum(order["total_amount"] for order in processed),
    }
    metrics_df = lake.batch_run_metrics(spark, data_dir)
    assert_rows(
        metrics_df.drop("start_time", "processing_date"), [expected] if records else []
    )
    assert all(row.start_time <= row.processing_date for row in metrics_df.collect())


def test_inventory_reports_file_stats_per_day(spark, data_dir):
    lines = read_rows(data_dir, "raw_order_lines")
    expected = []
    for day, day_lines in plain.group_by(
        lines, lambda line: plain.folder_day(line["file_path"])
    ).items():
        file_sizes = Counter()
        for line in day_lines:
            file_sizes[line["file_path"]] += len((line["line_text"] or "").encode()) + 1
        expected.append(
            (
                day,
                len(file_sizes),
                len(day_lines),
                file_sizes.total(),
                max(file_sizes.values()),
            )
        )
    assert_rows(lake.lake_inventory(spark, data_dir), expected)


def test_compaction_preserves_records_without_increasing_file_count(spark, data_dir):
    paths = {line["file_path"] for line in read_rows(data_dir, "raw_order_lines")}
    file_counts = Counter(map(plain.folder_day, paths))
    records_by_day = plain.group_by(
        plain.raw_records(data_dir), lambda record: record["day"]
    )
    expected = []
    for day, file_count in file_counts.items():
        objects = [
            record["value"]
            for record in records_by_day[day]
            if isinstance(record["value"], dict)
        ]
        counts = (
            len(objects),
            sum(map(len, objects)),
            len(records_by_day[day]) - len(objects),
        )
        expected.append((day, file_count, *counts, min(len(objects), 1)))
    assert_rows(lake.lake_compaction(spark, data_dir), expected)


def test_incremental_loads_match_single_load(spark, data_dir):
    fields = ("referral_source", "till_code", "gift_wrap", "delivery_slot")
    expected = [
        (
            day,
            len(records),
            *[
                sum(r["value"].get(field) is not None for r in records)
                for field in fields
            ],
        )
        for day, records in plain.group_by(
            plain.read_raw_objects(data_dir), lambda r: r["day"]
        ).items()
    ]
    assert_rows(lake.catalog_schema_update(spark, data_dir), expected)
