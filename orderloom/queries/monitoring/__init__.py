"""Service monitoring queries: metric rollups, panels, alarms and logs."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import alarms, logs, metrics, sketches
from orderloom.session import scratch_folder
from orderloom.sources.tables import read_table, stream_table
from orderloom.streaming.live_metrics import LiveAlarms, LiveRollup


def _read_alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate_selectors(
        read_table(spark, data_dir, "metric_points"),
        read_table(spark, data_dir, "alarm_rules"),
    )


def _read_processor_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.component_logs(read_table(spark, data_dir, "log_events"), "processor")


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric series into one-minute, five-minute and hourly windows."""
    return metrics.metric_rollups(read_table(spark, data_dir, "metric_points"))


def monitoring_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for each monitoring panel."""
    return metrics.panel_curves(
        read_table(spark, data_dir, "metric_points"),
        read_table(spark, data_dir, "panel_series"),
    )


def trailing_hour_totals(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 2, 1, tzinfo=UTC)
) -> DataFrame:
    """Sum each metric series over the hour before ``now``."""
    totals = metrics.trailing_totals(read_table(spark, data_dir, "metric_points"), now)
    return totals.withColumnRenamed("total", "hour_total")


def approx_metric_percentiles(
    spark: SparkSession,
    data_dir: str,
    metric_names: Collection[str] = ("run_ms", "lag_ms"),
) -> DataFrame:
    """Estimate hourly metric percentiles, by default for function run time and stream lag."""
    return sketches.metric_percentiles(
        read_table(spark, data_dir, "metric_points"), metric_names
    )


def alarm_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the state of each alarm in each period."""
    return alarms.alarm_states(_read_alarm_periods(spark, data_dir))


def alarm_incident_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident (consecutive periods in alarm) with its stack's error log lines."""
    incidents = alarms.alarm_incidents(_read_alarm_periods(spark, data_dir))
    return logs.incident_errors(incidents, read_table(spark, data_dir, "log_events"))


def recent_errors(
    spark: SparkSession, data_dir: str, pattern: str = "ERROR", limit: int = 20
) -> DataFrame:
    """Return the most recent error log lines from the stream processors."""
    return logs.recent_errors(_read_processor_logs(spark, data_dir), pattern, limit)


def swallowed_sink_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processor calls with a failed sink write, and whether each reported the failure."""
    return logs.swallowed_sink_errors(_read_processor_logs(spark, data_dir))


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rollups from the stream of metric points."""
    output_dir = scratch_folder(spark, "stream")
    rollup = LiveRollup(spark, f"{output_dir}/rollups")
    points = stream_table(spark, data_dir, "metric_points")
    rollup.start(points, f"{output_dir}/checkpoint").awaitTermination()
    return rollup.read()


def stream_alarm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alarm state transitions from the stream of metric points."""
    output_dir = scratch_folder(spark, "stream")
    live_alarms = LiveAlarms(spark, output_dir)
    points = stream_table(spark, data_dir, "metric_points")
    rules = read_table(spark, data_dir, "alarm_rules")
    live_alarms.start(points, rules, f"{output_dir}/checkpoint").awaitTermination()
    return live_alarms.read()
