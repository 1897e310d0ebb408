"""Queries over service logs. Log groups are named ``<stack>/<component>``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    make_dt_interval,
    max_by,
    regexp_count,
    regexp_extract,
    row_number,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderloom.functions.dates import period_start

_BATCH_DONE_PATTERN = r"\ABatch done: processed=(\d{1,9}) failed=(\d{1,9})\z"


def component_logs(logs: DataFrame, component: str) -> DataFrame:
    """Return the log lines for one component across all stacks."""
    return logs.filter(col("log_group").endswith(f"/{component}"))


def recent_errors(
    logs: DataFrame, pattern: str = "ERROR", limit: int = 20
) -> DataFrame:
    """Return the latest log lines whose message contains a case-sensitive regex match."""
    newest_first = [desc("ts"), desc("event_id")]
    rank = row_number().over(Window.orderBy(*newest_first))
    return (
        logs.filter(col("message").rlike(pattern))
        .orderBy(newest_first)
        .limit(limit)
        .select(rank.alias("recency_rank"), "event_id", "log_group", "ts", "message")
    )


def swallowed_sink_errors(logs: DataFrame) -> DataFrame:
    """Find calls that logged a write error. ``is_silent`` flags those reporting zero failures."""
    message = col("message")
    sort_key = when(message.rlike(_BATCH_DONE_PATTERN), struct("ts", "event_id"))
    calls = (
        logs.dropna(subset="call_id")
        .groupBy("call_id", "log_group")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(message.startswith("Error saving order")).alias("save_errors"),
            count_if(message.startswith("Error landing file")).alias("land_errors"),
            max_by(message, sort_key).alias("closing_line"),
        )
    )
    processed, failed = (
        regexp_extract("closing_line", _BATCH_DONE_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    return calls.filter(col("save_errors") + col("land_errors") > 0).select(
        "log_group",
        "call_id",
        "first_ts",
        "last_ts",
        "save_errors",
        "land_errors",
        processed.alias("reported_processed"),
        failed.alias("reported_failed"),
        failed.eqNullSafe(0).alias("is_silent"),
    )


def incident_errors(
    incidents: DataFrame, logs: DataFrame, lead_minutes: int = 10
) -> DataFrame:
    """Count error lines logged by each incident's stack during and shortly before the incident.

    Incidents start and end on minute boundaries, so lines are pre-aggregated by log group and
    minute. This turns the range join into an equi-join and reduces bursts to one row per minute.
    """
    error_counts = (
        logs.filter(col("message").rlike("(?i)error"))
        .groupBy("log_group", period_start(col("ts"), 60).alias("minute"))
        .agg(count("*").alias("lines"), F.min("ts").alias("first_at"))
    )
    # Stack names can contain slashes, so every prefix of the log group is a candidate join key.
    log_group = col("log_group")
    slashes = array_repeat(lit("/"), regexp_count(log_group, lit("/")))
    prefixes = transform(
        slashes,
        lambda slash, i: call_function("substring_index", log_group, slash, i + 1),
    )
    errors = error_counts.withColumn("stack", explode(prefixes))

    one_minute = make_dt_interval(mins=lit(1))
    minutes = sequence(
        col("started_at") - one_minute * lead_minutes,
        col("ended_at") - one_minute,
        one_minute,
    )
    return (
        incidents.withColumn("minute", explode(minutes))
        .join(errors, ["stack", "minute"], "left")
        .groupBy(incidents.columns)
        .agg(
            zeroifnull(F.sum("lines")).alias("error_lines"),
            F.min("first_at").alias("first_error_at"),
        )
        .drop("stack")
    )
