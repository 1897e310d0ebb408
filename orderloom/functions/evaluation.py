"""Helpers for evaluating an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can reference without recomputing it.

    Predicate pushdown normally moves a filter below the projection and duplicates the column's
    expression. The generator (``explode``) acts as a pushdown barrier.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]
