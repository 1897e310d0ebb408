"""Ad-hoc SQL over published tables, with the result saved as CSV."""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.crawl import crawl_zone
from orderloom.session import use_utc
from orderloom.sources.results import flatten_for_csv, read_csv, write_csv


class Export(NamedTuple):
    """An export's output folder and the rows read back from it."""

    folder: str
    rows: DataFrame


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session-scoped temporary view, without copying data."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def export_sql(spark: SparkSession, statement: str, results_folder: str) -> Export:
    """Run any Spark SQL statement and save its result in a new folder under ``results_folder``."""
    use_utc(spark)
    result = flatten_for_csv(spark.sql(statement))
    folder = f"{results_folder}/{uuid.uuid4().hex}"
    write_csv(result, folder)
    return Export(folder, read_csv(spark, folder, result.schema))


def export_zone_sql(
    spark: SparkSession,
    statement: str,
    zone: str,
    results_folder: str,
    database: str,
    table: str,
    required: Sequence[str] = (),
) -> Export:
    """Crawl a JSON zone into ``database.table``, then query it with ``export_sql``.

    The statement can reference the ``required`` fields even if no record contains them yet.
    """
    crawl_zone(spark, zone, database, table, required=required)
    return export_sql(spark, statement, results_folder)
