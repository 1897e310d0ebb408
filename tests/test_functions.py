"""Edge-case and property-based tests for column expressions."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from orderloom.functions import dates, json_text, labels, money
from tests.support import plain
from tests.support.awkward import TIME_SUFFIXES, INVALID_DATES

fast_settings = settings(max_examples=8, deadline=None, derandomize=True, database=None)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=6)
    | st.sampled_from(["{}", "[1]", "null", "7", "added"]),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner),
    max_leaves=5,
)


def evaluate(spark, build_expr, *columns):
    """Apply ``build_expr`` to columns containing the given values and collect the results."""
    df = spark.createDataFrame(
        pa.table({f"c{n}": values for n, values in enumerate(columns)})
    )
    return [row[0] for row in df.select(build_expr(*map(col, df.columns))).collect()]


def test_date_parsing_matches_reference(spark):
    texts = [
        f"{day}{time}"
        for day in ("2024-02-29", "1969-12-31", "1500-01-02")
        for time in TIME_SUFFIXES
    ]
    texts += [*INVALID_DATES, "2023-02-29", None]
    parsed = [plain.parse_date(text) for text in texts]
    assert evaluate(spark, dates.utc_instant, texts) == [
        plain.to_utc(ts) for ts in parsed
    ]
    local_times = [ts and ts.replace(tzinfo=None) for ts in parsed]
    assert evaluate(spark, dates.wall_clock, texts) == local_times


@pytest.mark.parametrize(
    ("text", "batch", "stream"),
    [
        ("2024-01-03T10:00:00", (3, 10, 4, False), (3, 10, 2, False)),
        ("2024-01-06T10:00:00", (6, 10, 7, True), (6, 10, 5, True)),
        ("2024-01-07T10:00:00Z", (7, 10, 1, True), (7, 10, 6, True)),
        ("2024-01-05T23:30:00-05:00", (6, 4, 7, True), (5, 23, 4, False)),
        ("not-a-date", (None, None, None, None), (15, 0, 5, True)),
    ],
)
def test_batch_and_stream_time_features_use_different_conventions(
    spark, text, batch, stream
):
    columns = ["order_day", "order_hour", "order_weekday", "is_weekend"]
    batch_features = dates.time_features(dates.utc_instant(lit(text)))
    stream_features = dates.stream_time_features(
        lit(text), dates.timestamp_literal(date(2025, 2, 15))
    )
    for features, expected in ((batch_features, batch), (stream_features, stream)):
        assert spark.range(1).withColumns(features).select(columns).first() == expected


def test_time_features_and_formatting_at_year_boundary(spark):
    ts = dates.timestamp_literal(datetime(2024, 12, 30, 7, 8, 9, 10))
    features = dates.time_features(ts)
    date_parts = [
        features[f"order_{name}"] for name in ("year", "quarter", "week", "minute")
    ]
    assert spark.range(1).select(date_parts).first() == (2024, 4, 1, 8)
    formatted = [
        dates.format_iso_timestamp(ts),
        dates.date_key(ts),
        dates.format_batch_timestamp(ts),
    ]
    assert spark.range(1).select(formatted).first() == (
        "2024-12-30T07:08:09.000010",
        "2024/12/30",
        "20241230_070809_000010",
    )


def test_period_start_floors_pre_epoch_timestamps(spark):
    timestamps = ["1969-12-31T23:59:59.5", "1970-01-01"]
    starts = evaluate(
        spark, lambda text: dates.period_start(dates.utc_instant(text), 300), timestamps
    )
    assert starts == [datetime(1969, 12, 31, 23, 55), datetime(1970, 1, 1)]


def test_batch_and_stream_segments_differ_for_age_70_plus_or_null(spark):
    ages = [24, 25, 39, 40, 54, 55, 69, 70, None]
    shared = ["Gen Z", "Millennial", "Millennial", "Gen X", "Gen X", "Boomer", "Boomer"]
    assert evaluate(spark, labels.customer_segment, ages) == [
        *shared,
        "Silent",
        "Silent",
    ]
    stream_segments = evaluate(
        spark, lambda age: labels.customer_segment(age, "stream"), ages
    )
    assert stream_segments == [*shared, "Boomer", "Gen Z"]


def test_exactly_500_is_high_value_in_batch_only(spark):
    totals = [499.99, 500, 500.01, None]
    assert evaluate(spark, labels.is_high_value, totals) == [False, True, True, False]
    stream_flags = evaluate(
        spark, lambda total: labels.is_high_value(total, "stream"), totals
    )
    assert stream_flags == [False, False, True, False]


def test_unknown_profile_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown profile"):
        labels.is_high_value(lit(1), "live")


def test_money_rounds_half_away_from_zero(spark):
    rounded = evaluate(
        spark, money.money_as_decimal, [2.675, -1.005, 0.004, 1e16, 1e300]
    )
    assert rounded == [Decimal("2.68"), Decimal("-1.01"), 0, None, None]


def price(spark, orders):
    def build_amounts(*operands):
        return struct(*money.price_order(*operands).values())

    return evaluate(spark, build_amounts, *map(list, zip(*orders)))


@fast_settings
@given(
    st.lists(
        st.tuples(st.floats(-1e6, 1e6), st.floats(-100, 100), st.integers(-200, 200)),
        min_size=40,
    )
)
def test_pricing_is_exact(spark, orders):
    orders += [
        (10.7, 1.0, 25),
        (0.015, 1 / 3, 0),
        (0.0049999996, 1.0, 0),
        (1.0, 1.0, None),
    ]
    assert price(spark, orders) == [plain.compute_amounts(*order) for order in orders]


def test_amounts_are_null_on_overflow(spark):
    orders = [
        (1e300, 1.0, 5),
        (1e15, 1e15, 5),
        (9999999999999998.0, 2.0, 5),
        (1e15, 1.0, 10**18),
    ]
    assert price(spark, orders) == [(None, None, None)] * 3 + [(10**15, None, None)]


@fast_settings
@given(st.lists(st.lists(JSON_VALUES, min_size=1, max_size=4), min_size=15))
def test_split_values_preserves_all_array_elements(spark, arrays):
    split = evaluate(
        spark, json_text.split_values, [json.dumps(values)[1:-1] for values in arrays]
    )
    assert [[json.loads(text) for text in texts] for texts in split] == arrays


@fast_settings
@given(
    st.lists(
        st.dictionaries(st.just("added") | st.text(max_size=3), JSON_VALUES),
        min_size=15,
    )
)
def test_with_fields_preserves_other_fields_and_returns_single_line(spark, objects):
    texts = [json.dumps(fields, indent=1) for fields in objects]
    lines = evaluate(
        spark, lambda text: json_text.with_fields(text, {"added": lit(1)}), texts
    )
    for line, fields in zip(lines, objects, strict=True):
        assert "\n" not in line
        other_fields = {
            name: value for name, value in fields.items() if name != "added"
        }
        assert json.dumps(json.loads(line)) == json.dumps(other_fields | {"added": 1})
