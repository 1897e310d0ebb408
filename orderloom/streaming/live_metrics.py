"""Streaming metric rollups and alarm state transitions.

There is no watermark: a late data point updates the period that contains its event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.alarms import (
    RULE_PARAMS,
    ALARM_KEYS,
    alarm_transitions,
    add_periods,
)
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.metrics import SERIES_KEYS, metric_rollup, evaluate_selectors
from orderloom.session import cached
from orderloom.sources.keyed import KeyedTable
from orderloom.streaming.runner import start_updates


class LiveRollup:
    """Count, sum, mean and maximum per series and period, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, seconds: int = 300):
        self.seconds = seconds
        self._table = KeyedTable(spark, folder, [*SERIES_KEYS, "period_start"])

    def start(
        self, points: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the periods affected by each micro-batch of ``points``."""
        rollup = metric_rollup(points, self.seconds)
        return start_updates(rollup, self._table.upsert, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the current rollups, including periods that are still open."""
        return self._table.read()


class LiveAlarms:
    """Incrementally maintained alarm state transitions, stored under ``folder``.

    An alarm's state depends only on the last few periods. Each micro-batch therefore re-evaluates
    a series from just before its earliest affected period, so cost does not grow with history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._periods = KeyedTable(
            spark, f"{folder}/periods", [*ALARM_KEYS, "period_start"]
        )
        self._changes = KeyedTable(
            spark, f"{folder}/changes", [*ALARM_KEYS, "period_start"]
        )
        self._spans = KeyedTable(spark, f"{folder}/spans", ALARM_KEYS)

    def start(
        self,
        points: DataFrame,
        rules: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start evaluating ``rules`` on ``points``. The folder and checkpoint must stay paired."""
        return start_updates(
            evaluate_selectors(points, rules), self._apply, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the state transitions based on all points processed so far."""
        return self._changes.read()

    def _apply(self, periods: DataFrame, name: str) -> None:
        self._periods.upsert(periods, name)
        with cached(self._touched_series(periods)) as series:
            if self._changes.exists:
                self._revise_changes(series, name)
            else:
                self._changes.upsert(alarm_transitions(periods), name)
            self._spans.upsert(series.select(*ALARM_KEYS, "first", "last"), name)

    def _touched_series(self, periods: DataFrame) -> DataFrame:
        """Return the ``first``, ``last`` and ``since`` periods of each affected series.

        Re-evaluation starts at ``since``: the earliest affected period, or the previous end of
        the series if that is earlier, so that any new gap is covered.
        """
        start = col("period_start")
        spans = periods.withColumns({"first": start, "last": start, "since": start})
        if self._spans.exists:
            stored = self._spans.read(periods.select(ALARM_KEYS)).withColumn(
                "since", col("last")
            )
            spans = spans.unionByName(stored, allowMissingColumns=True)
        return spans.groupBy(ALARM_KEYS).agg(
            *[F.min(col_name).alias(col_name) for col_name in ("first", "since")],
            *[F.max(col_name).alias(col_name) for col_name in ("last", *RULE_PARAMS)],
        )

    def _revise_changes(self, series: DataFrame, name: str) -> None:
        """Upsert only new or changed transitions, and delete those that no longer apply."""
        start = col("period_start")
        lookback = add_periods(col("since"), -col("evaluation_periods"))
        bounds = broadcast_if_small(
            series.select(*ALARM_KEYS, "since", lookback.alias("lead_in"))
        )
        # A literal bound allows predicate pushdown, so the scan skips older files.
        is_recent = start >= bounds.agg(F.min("lead_in")).first()[0]

        def read_since(table: KeyedTable, bound_col: str) -> DataFrame:
            df = table.read().filter(is_recent).join(bounds, ALARM_KEYS)
            return df.filter(start >= col(bound_col)).drop("since", "lead_in")

        # One non-breaching period represents all history before the lookback window.
        placeholders = series.filter(col("first") < lookback).withColumns(
            {"period_start": add_periods(lookback, -1), "observed": col("threshold")}
        )
        recent = read_since(self._periods, "lead_in")
        periods = recent.unionByName(placeholders, allowMissingColumns=True)
        changes = (
            alarm_transitions(periods)
            .join(bounds, ALARM_KEYS)
            .filter(start >= col("since"))
        )
        with (
            cached(changes.drop("since", "lead_in")) as computed,
            cached(read_since(self._changes, "since")) as stored,
        ):
            self._changes.upsert(
                computed.subtract(stored), name, deleted=stored.subtract(computed)
            )
