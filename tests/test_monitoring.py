"""Check alarm states against hand-computed results, and verify the default rules and panels."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderloom.operators import alarms, metrics
from orderloom.sources import presets
from orderloom.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.rows import BASE_TIME, make_df, make_metric_point, make_alarm_rule

VALUES_BY_MINUTE = {0: 11, 1: 11, 2: 10, 3: 11, 5: 11, 6: 12, 7: 15, 11: 0}


def observe_metrics(spark, **rule_overrides):
    points_df = make_df(
        spark,
        "metric_points",
        [make_metric_point(*entry) for entry in VALUES_BY_MINUTE.items()],
    )
    return metrics.evaluate_selectors(
        points_df, make_df(spark, "alarm_rules", [make_alarm_rule(**rule_overrides)])
    )


@pytest.mark.parametrize(
    ("changes", "states"),
    [
        ({}, "OAOOOOAAOIIO"),
        ({"missing_policy": "not_breaching"}, "OAOOOOAAOOOO"),
        ({"evaluation_periods": 1}, "AAOAIAAAIIIO"),
        ({"evaluation_periods": 3}, "OOOOOOOAOOIO"),
    ],
)
def test_alarm_states_reflect_breaches_and_missing_data(spark, changes, states):
    rows = (
        alarms.alarm_states(observe_metrics(spark, **changes))
        .orderBy("period_start")
        .collect()
    )
    assert "".join(row.state[0] for row in rows) == states


def test_incidents_group_consecutive_alarm_periods(spark):
    incidents_df = alarms.alarm_incidents(observe_metrics(spark))
    minutes_df = incidents_df.select(
        F.minute("started_at"), F.minute("ended_at"), "peak"
    )
    assert_rows(minutes_df, [(1, 2, 11), (6, 8, 15)])


def test_unknown_statistic_raises(spark):
    with pytest.raises(PySparkException, match="Unknown statistic p99"):
        observe_metrics(spark, statistic="p99").collect()


def test_trailing_totals_include_window_start_and_exclude_end(spark):
    rows = [
        make_metric_point(minute, 1, stack="a", job="etl")
        for minute in (-11, -10, -1, 0)
    ]
    rows += [
        make_metric_point(-30, 1, stack="b", job="etl"),
        make_metric_point(-1, 1, stack="a"),
        make_metric_point(-1, 1, "calls"),
    ]
    points_df = make_df(spark, "metric_points", rows)
    selected_df = metrics.select_series(
        points_df, "functions", "failures", {"job": "etl"}
    )
    totals_df = metrics.trailing_totals(selected_df, BASE_TIME, timedelta(minutes=10))
    assert_rows(
        totals_df.select("dims", "total"),
        [("job=etl,stack=a", 2), ("job=etl,stack=b", 0)],
    )


def test_presets_match_sample_tables(spark, sample_dir):
    rules_df = read_table(spark, sample_dir, "alarm_rules")
    assert_rows(presets.default_alarm_rules(spark), rules_df.collect())
    panel_series_df = read_table(spark, sample_dir, "panel_series")
    assert_rows(presets.default_panel_series(spark), panel_series_df.collect())
