"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    customers,
    feed,
    keyed,
    lake,
    monitoring,
    products,
    sales,
    stream,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (
            customers,
            feed,
            keyed,
            lake,
            monitoring,
            products,
            sales,
            stream,
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
