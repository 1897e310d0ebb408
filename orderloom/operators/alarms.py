"""Threshold alarms over metric series.

A period breaches if its statistic is above the rule's threshold. With N evaluation periods, the
state is ALARM if the last N all breach, INSUFFICIENT_DATA if the last N are all empty and the rule
has no missing-data policy, and otherwise OK.

All functions take the output of ``metrics.observe(points, rules)``. It has one row per non-empty
period, so window partition size is bounded by the time range regardless of data volume. States of
empty periods are derived from the gap length, and their rows are generated only when needed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

ALARM_KEYS = ["rule_name", "dims"]
RULE_PARAMS = ["period_seconds", "evaluation_periods", "threshold", "missing_policy"]


def _alarm_window() -> WindowSpec:
    return Window.partitionBy(ALARM_KEYS).orderBy("period_start")


def add_periods(start: Column, num_periods: Column | int) -> Column:
    """Shift ``start`` forward by ``num_periods``, using the rule's period length."""
    period_seconds = col("period_seconds").cast("long")
    return timestamp_seconds(unix_seconds(start) + period_seconds * num_periods)


def _evaluate_periods(periods: DataFrame) -> DataFrame:
    """Add ``is_alarm``, the breach ``streak`` ID and the ``gap`` to the next non-empty period."""
    index = col("number")
    is_breach = col("observed") > col("threshold")
    window = _alarm_window()
    continues_streak = lag(when(is_breach, index)).over(window).eqNullSafe(index - 1)
    streak_length = index - col("streak") + 1
    return (
        periods.withColumn(
            "number",
            (unix_seconds("period_start") / col("period_seconds")).cast("long"),
        )
        .withColumns(
            {
                "streak": when(~continues_streak, index),
                "gap": zeroifnull(lead(index).over(window) - index - 1),
            }
        )
        .withColumn("streak", F.max("streak").over(window))
        .withColumn(
            "is_alarm", is_breach & (streak_length >= col("evaluation_periods"))
        )
    )


def _states_at_offsets(evaluated: DataFrame, offsets: Column) -> DataFrame:
    """Return the state of each non-empty period (offset 0) and the empty ones at ``offsets``."""
    offset = col("offset")
    is_insufficient = (offset >= col("evaluation_periods")) & col(
        "missing_policy"
    ).isNull()
    state = (
        when((offset == 0) & col("is_alarm"), "ALARM")
        .when(is_insufficient, "INSUFFICIENT_DATA")
        .otherwise("OK")
    )
    return evaluated.withColumn("offset", explode(offsets)).select(
        *ALARM_KEYS,
        add_periods(col("period_start"), offset).alias("period_start"),
        when(offset == 0, col("observed")).alias("observed"),
        state.alias("state"),
    )


def alarm_states(periods: DataFrame) -> DataFrame:
    """Return the state of every period from a series' first to last point, including gaps."""
    return _states_at_offsets(_evaluate_periods(periods), sequence(lit(0), "gap"))


def alarm_transitions(periods: DataFrame) -> DataFrame:
    """Return the periods in which the state changes. These transitions trigger alerts."""
    # Within a gap, the state can change only in its first and its Nth period.
    offsets = array_distinct(array(lit(0), lit(1), "evaluation_periods"))
    states = _states_at_offsets(
        _evaluate_periods(periods), F.filter(offsets, lambda x: x <= col("gap"))
    )
    return (
        states.withColumn("previous_state", lag("state").over(_alarm_window()))
        .filter(~col("state").eqNullSafe(col("previous_state")))
        .select(*ALARM_KEYS, "period_start", "previous_state", "state", "observed")
    )


def alarm_incidents(periods: DataFrame) -> DataFrame:
    """Group consecutive ALARM periods into incidents, each with its ``stack`` and peak value."""
    return (
        _evaluate_periods(periods)
        .filter("is_alarm")
        .groupBy(*ALARM_KEYS, "stack", "streak")
        .agg(
            F.min("period_start").alias("started_at"),
            F.max(add_periods(col("period_start"), 1)).alias("ended_at"),
            F.max("observed").alias("peak"),
        )
        .drop("streak")
    )
