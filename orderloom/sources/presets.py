"""Default alarm rules and monitoring panels, used when no custom tables are provided."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType

from orderloom.schemas import INPUT_TABLES

_PRODUCER = {"function": "producer"}
_PROCESSOR = {"function": "processor"}
_ORDERS = {"table": "orders"}
_LIVE = {"stage": "live"}
_ETL = {"job": "etl", "run": "all"}
_NOT_BREACHING = "not_breaching"

# Rule, namespace, metric, dimensions, statistic, seconds, periods, threshold, missing-data policy.
ALARM_RULES = [
    (
        "producer_failures",
        "functions",
        "failures",
        _PRODUCER,
        "Sum",
        300,
        2,
        10,
        _NOT_BREACHING,
    ),
    (
        "processor_failures",
        "functions",
        "failures",
        _PROCESSOR,
        "Sum",
        300,
        2,
        10,
        _NOT_BREACHING,
    ),
    (
        "processor_concurrency",
        "functions",
        "concurrency",
        _PROCESSOR,
        "Maximum",
        60,
        1,
        900,
        None,
    ),
    ("stream_lag", "stream", "lag_ms", {}, "Maximum", 300, 2, 60000, _NOT_BREACHING),
    ("stream_backlog", "stream", "backlog", {}, "Average", 300, 2, 1000, None),
    (
        "keyed_table_errors",
        "keyed_table",
        "client_errors",
        _ORDERS,
        "Sum",
        300,
        2,
        10,
        None,
    ),
    ("lake_errors", "lake", "client_errors", {}, "Sum", 300, 2, 50, None),
    (
        "batch_task_failures",
        "batch",
        "tasks_failed",
        _ETL,
        "Sum",
        3600,
        1,
        1,
        _NOT_BREACHING,
    ),
    ("gateway_errors", "gateway", "client_errors", _LIVE, "Sum", 300, 2, 100, None),
]

# Panel, namespace, metrics, dimensions, statistic, seconds. Each metric is one time series.
PANELS = [
    (
        "gateway",
        "gateway",
        ["requests", "client_errors", "server_errors"],
        _LIVE,
        "Sum",
        300,
    ),
    ("activity", "functions", ["calls", "failures"], _PRODUCER, "Sum", 300),
    ("activity", "functions", ["calls", "failures"], _PROCESSOR, "Sum", 300),
    ("stream", "stream", ["records_in", "bytes_in"], {}, "Sum", 300),
    ("stream", "stream", ["lag_ms"], {}, "Maximum", 300),
    ("duration", "functions", ["run_ms"], _PRODUCER, "Average", 300),
    ("duration", "functions", ["run_ms"], _PROCESSOR, "Average", 300),
    ("keyed_table", "keyed_table", ["read_units", "write_units"], _ORDERS, "Sum", 300),
    ("keyed_table", "keyed_table", ["client_errors"], _ORDERS, "Sum", 300),
    ("lake", "lake", ["requests", "reads", "writes"], {}, "Sum", 300),
    ("batch", "batch", ["tasks_done", "tasks_failed"], _ETL, "Sum", 3600),
    ("health", "functions", ["concurrency"], {}, "Maximum", 60),
    ("health", "functions", ["throttled"], {}, "Sum", 60),
]


def default_alarm_rules(spark: SparkSession) -> DataFrame:
    """Return ``ALARM_RULES`` as a DataFrame with the ``alarm_rules`` schema."""
    return _literal_dataframe(spark, "alarm_rules", ALARM_RULES)


def default_panel_series(spark: SparkSession) -> DataFrame:
    """Return ``PANELS`` as a DataFrame with the ``panel_series`` schema."""
    series = [
        (
            ".".join([panel, metric, *dims.values()]),
            panel,
            namespace,
            metric,
            dims,
            *aggregation,
        )
        for panel, namespace, metrics, dims, *aggregation in PANELS
        for metric in metrics
    ]
    return _literal_dataframe(spark, "panel_series", series)


def _literal_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    """Embed ``rows`` as a literal in the query plan so the optimizer knows the data is small."""
    schema = INPUT_TABLES[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    for record in records:
        pairs = record["dimensions"].items()
        record["dimensions"] = [
            {"dim_name": name, "dim_value": value} for name, value in pairs
        ]
    literal = from_json(lit(json.dumps(records)), ArrayType(schema))
    return spark.range(1).select(inline(literal))
