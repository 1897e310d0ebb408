"""Tests for the streaming job across micro-batches, failures and restarts."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    json_array_length,
    lit,
    when,
)

from orderloom.operators import stream_records
from orderloom.sources import lake, streams
from orderloom.sources.files import SharedPath
from orderloom.sources.keyed import KeyedTable
from orderloom.streaming.audit import count_delivered_records
from orderloom.streaming.order_job import OrderSinks, start_order_job
from orderloom.streaming.subscription import (
    subscribe_from_latest,
    rebatch,
    start_subscription,
)
from tests.support.compare import assert_rows
from tests.support.rows import (
    BASE_TIME,
    DEFAULT_ORDER,
    add_file,
    make_delivery,
    make_event,
    make_df,
    make_order_json,
    record,
)


def test_sink_failure_fails_micro_batch_and_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    source = str(tmp_path / "source")
    output = str(tmp_path / "out")

    def run_job():
        deliveries = streams.read_order_stream(spark, source)
        start_order_job(
            deliveries, output, str(tmp_path / "checkpoint")
        ).awaitTermination()

    newer_record = record(make_order_json(quantity=3), "10")
    older_record = record(make_order_json(quantity=1), "9")
    # The malformed payload is synthetic test data.
    add_file(
        source, "stream_batches", [make_delivery(1, newer_record, record("{oops"))]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(KeyedTable, "upsert")
        run_job()
    add_file(
        source,
        "stream_batches",
        [make_delivery(2, older_record, record("{}")), make_delivery(3)],
    )
    run_job()

    sinks = OrderSinks(spark, output)
    assert_rows(count_delivered_records(sinks), [(1, 1, 1, 1), (2, 2, 0, 0)])
    assert_rows(
        sinks.orders.read().select("sequence_number", "quantity"), [("10", 3.0)]
    )
    assert_rows(
        sinks.reports().select("batch_id", "status_code"),
        [(1, 200), (2, 200), (3, 500)],
    )
    arrays = lake.read_lines(spark, sinks.array_zone).collect()
    assert sorted(len(json.loads(array.line_text)) for array in arrays) == [1, 2]
    assert all(
        "/year=2024/month=11/day=27/part-" in array.file_path for array in arrays
    )


def test_replay_of_committed_batch_skips_input_and_completes_file_moves(
    spark, tmp_path, monkeypatch
):
    # The malformed records are synthetic test data.
    malformed_records = record("{oops"), record("{}", None), None
    delivery = make_delivery(
        1,
        record(make_order_json()),
        record(make_order_json(order_id=None)),
        *malformed_records,
    )
    rows = [delivery, delivery, make_delivery(2), make_delivery(3) | {"records": None}]
    deliveries = make_df(spark, "stream_batches", rows)
    sinks = OrderSinks(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SharedPath, "merge_into")
        sinks.write(deliveries, "only")
    assert sinks.reports().isEmpty()

    fail_on_read_df = deliveries.repartition(1).filter(
        assert_true(col("batch_id") < 0).isNull()
    )
    OrderSinks(spark, str(tmp_path)).write(fail_on_read_df, "only")
    assert_rows(count_delivered_records(sinks), [(1, 4, 6, 1)])
    assert_rows(
        sinks.reports().select("batch_id", "total_records"), [(1, 10), (2, 0), (3, 0)]
    )
    arrays = lake.read_lines(spark, sinks.array_zone)
    assert_rows(arrays.select(json_array_length("line_text")), [(4,)])


@pytest.mark.parametrize("start", [start_order_job, start_subscription])
def test_stateful_stream_recovers_from_failure_before_checkpoint_commit(
    spark, tmp_path, monkeypatch, start
):
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("source", "out", "checkpoint")
    )
    original_write = OrderSinks.write

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    def run_job():
        deduplicated_df = streams.read_order_stream(spark, source).dropDuplicates(
            ["batch_id"]
        )
        start(deduplicated_df, output, checkpoint, interval=None).awaitTermination()

    first_delivery, second_delivery = (
        make_delivery(n, record(make_order_json(order_id=f"o{n}"))) for n in (1, 2)
    )
    add_file(source, "stream_batches", [first_delivery])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(OrderSinks, "write", write_then_fail)
        run_job()
    add_file(source, "stream_batches", [first_delivery, second_delivery])
    run_job()
    assert_rows(
        count_delivered_records(OrderSinks(spark, output)).drop("batch_id"),
        [(1, 0, 1)] * 2,
    )


def decode_and_enrich(spark, *records):
    deliveries = make_df(spark, "stream_batches", [make_delivery(5, *records)])
    return stream_records.enrich_records(stream_records.decode_records(deliveries))


def test_landing_lines_preserve_payload_and_add_stream_fields(spark):
    payload = DEFAULT_ORDER | {"gift": {"note": "été"}, "price": "19.90"}
    line = stream_records.landing_lines(
        decode_and_enrich(spark, record(json.dumps(payload), "7"))
    ).first()
    assert json.loads(line.line_text) == payload | {
        "processed_timestamp": "2024-11-27T12:00:00.000000",
        "sequence_number": "7",
        "partition_key": "cust_1",
        "customer_segment": "Millennial",
        "order_year": 2024,
        "order_month": 11,
        "order_day": 27,
        "order_hour": 10,
        "order_weekday": 2,
        "is_weekend": False,
        "is_high_value": False,
        "order_size": "Medium",
        "_batch_id": 5,
    }


def test_keyed_orders_preserve_unknown_fields_and_mistyped_values(spark):
    records = record(make_order_json(gift_wrap=True)), record(
        make_order_json(price={"cents": 1})
    )
    valid_row, mistyped_row = stream_records.keyed_orders(
        decode_and_enrich(spark, *records)
    ).collect()
    assert (
        valid_row.other_fields == {"gift_wrap": "true"}
        and str(valid_row.price) == "50.00"
    )
    assert (
        mistyped_row.price is None
        and mistyped_row.other_fields["price"] == '{"cents":1}'
    )
    assert mistyped_row.total_amount == 90


def test_large_delivery_is_split_into_multiple_arrays(spark):
    lines = stream_records.landing_lines(
        decode_and_enrich(spark, *[record("{}")] * 230)
    )
    lengths = stream_records.landing_arrays(lines).select(
        json_array_length("line_text")
    )
    assert_rows(lengths, [(100,), (100,), (30,)])


def test_rebatch_enforces_size_and_time_limits_and_preserves_ordering(spark):
    sequence_numbers = iter(range(99))

    def make_timed_delivery(batch_id, offset_seconds, num_records):
        records = [
            record("{}", str(next(sequence_numbers))) for _ in range(num_records)
        ]
        return make_delivery(
            batch_id, *records, at=BASE_TIME + timedelta(seconds=offset_seconds)
        )

    deliveries = [
        make_timed_delivery(1, 0, 2),
        make_timed_delivery(2, 1, 0),
        make_timed_delivery(3, 4.9, 5),
        make_timed_delivery(4, 5, 1),
    ]
    with_duplicate_df = make_df(spark, "stream_batches", [*deliveries, deliveries[0]])
    batches = rebatch(with_duplicate_df, max_records=3, first_id=40)
    assert_rows(
        batches.select("batch_id", array_join("records.sequence_number", "")),
        [(40, "012"), (43, "345"), (46, "6"), (47, "7")],
    )


def test_subscription_skips_initial_backlog_and_resumes_from_checkpoint(
    spark, tmp_path
):
    source, output, checkpoint = (
        str(tmp_path / name) for name in ("source", "out", "checkpoint")
    )

    def publish_order(batch_id, order_id):
        delivery = make_delivery(batch_id, record(make_order_json(order_id=order_id)))
        add_file(source, "stream_batches", [delivery])

    def subscribe(interval):
        deliveries = subscribe_from_latest(spark, source, checkpoint)
        return start_subscription(deliveries, output, checkpoint, interval)

    publish_order(1, "backlog")
    query = subscribe("1 second")
    try:
        publish_order(2, "live")
        query.processAllAvailable()
    finally:
        query.stop()
    publish_order(3, "while down")
    subscribe(interval=None).awaitTermination()

    sinks = OrderSinks(spark, output)
    assert_rows(sinks.orders.read().select("order_id"), [("live",), ("while down",)])
    assert sinks.reports().select("batch_id").distinct().count() == 2


def test_topic_rows_are_converted_to_deliveries(spark):
    topic_df = spark.range(2).select(
        (1 - col("id")).alias("offset"),
        lit(7).alias("partition"),
        lit(b"cust_1").alias("key"),
        when(col("id") == 0, lit(b"\xff"))
        .otherwise(make_order_json().encode())
        .alias("value"),
        lit(BASE_TIME).alias("timestamp"),
    )
    messages = streams.from_topic(topic_df)
    decoded_df = stream_records.decode_records(streams.as_deliveries(messages))
    assert_rows(
        decoded_df.select("sequence_number", "order_id", "error"),
        [("7", "o1", None), ("100007", None, "payload is not UTF-8")],
    )


def test_resent_order_keeps_higher_sequence_number_across_partitions(spark):
    events = [
        make_event(5, order_id="a"),
        make_event(8, order_id="a", customer_id="cust_2"),
    ]
    is_resent = col("key") == "cust_2"
    topic_metadata = {
        "partition": is_resent.cast("int"),
        "offset": when(is_resent, 0).otherwise(900),
        "timestamp": lit(BASE_TIME),
    }
    topic_df = streams.to_topic(make_df(spark, "order_events", events)).withColumns(
        topic_metadata
    )
    messages = streams.from_topic(topic_df).select("partition_key", "sequence_number")
    assert_rows(messages, [("cust_1", 5), ("cust_2", 8)])


def test_to_topic_keys_by_customer_and_sorts_by_sequence_number(spark):
    messages = streams.to_topic(
        make_df(spark, "order_events", [make_event(2), make_event(1)])
    ).collect()
    assert [(row.key, json.loads(row.value)) for row in messages] == [
        ("cust_1", DEFAULT_ORDER),
        ("cust_1", DEFAULT_ORDER | {"order_id": "o2"}),
    ]
