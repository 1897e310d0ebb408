"""Helpers for order-independent comparison of DataFrames with expected rows."""

import math
from decimal import Decimal

import duckdb

from orderloom.queries.expected import expand, expected_sql
from orderloom.schemas import INPUT_TABLES


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(expand(statement))
        return result.columns, result.fetchall()


def _sort_key(row, float_mask):
    exact = [value for value, is_float in zip(row, float_mask) if not is_float]
    rounded = [
        value and float(f"{value:.6g}")
        for value, is_float in zip(row, float_mask)
        if is_float
    ]
    return [(value is None, value) for value in exact + rounded]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and isinstance(actual, Decimal) == isinstance(
        expected, Decimal
    )


def assert_rows(df, expected):
    """Assert that ``df`` contains exactly the expected rows, in any order.

    Each expected row is a tuple or a dictionary containing every column of ``df``.
    """
    float_mask = [dtype == "double" for _, dtype in df.dtypes]
    expected_rows = [
        tuple(row[name] for name in df.columns) if isinstance(row, dict) else tuple(row)
        for row in expected
    ]
    actual_rows = sorted(
        map(tuple, df.collect()), key=lambda row: _sort_key(row, float_mask)
    )
    expected_rows.sort(key=lambda row: _sort_key(row, float_mask))
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` matches the result of ``query``'s reference SQL on ``data_dir``."""
    columns, rows = run_sql(data_dir, expected_sql(query))
    assert df.columns == columns
    assert_rows(df, rows)
