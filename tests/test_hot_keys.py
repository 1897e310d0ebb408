"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    last,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from orderloom.operators import joins
from orderloom.operators.ordered import (
    first_after,
    last_before,
    scan_by_key,
    sum_before,
)
from orderloom.queries import keyed, products
from orderloom.session import overridden
from tests.support.compare import assert_matches_sql, assert_rows

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """A skewed DataFrame where key 7 has about half the rows and a long run of null values."""
    row_id = col("id")
    return spark.range(4000).select(
        row_id,
        when(row_id % 2 == 0, 7).when(row_id % 5 != 0, row_id % 41).alias("key"),
        when((row_id % 3 != 0) & ~row_id.between(700, 3500), row_id % 11).alias(
            "value"
        ),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_scan_by_key_matches_window_functions(skewed, keys):
    value = col("value")
    scanned = scan_by_key(
        skewed,
        keys,
        ["id"],
        a=last_before(value),
        b=first_after(value),
        c=sum_before(value),
    )
    window = Window.partitionBy(keys).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.select(
        "*",
        last(value, ignorenulls=True).over(preceding),
        first(value, ignorenulls=True).over(following),
        zeroifnull(F.sum(value).over(preceding)),
    )
    assert_rows(scanned, expected.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_regular_join_and_reduces_skew(spark, skewed, how):
    lookup = spark.range(5, 60).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with overridden(spark, NO_BROADCAST_OR_AQE):
        joined = joins.salted_join(skewed, lookup, ["key"], how, col("id"))
        assert_rows(joined, skewed.join(lookup, "key", how).collect())
        partition_counts = (
            joined.filter("key = 7").groupBy(spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) < 1000


def test_fits_broadcast_accepts_only_tables_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(10).withColumn("text", lit("x")))
    assert not joins.fits_broadcast(spark.range(10).withColumn("text", lit("x" * 1000)))
    assert not joins.fits_broadcast(spark.range(1000))


@pytest.mark.parametrize(
    "query", [keyed.orders_for_customers, products.product_affinity]
)
def test_results_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with overridden(spark, NO_BROADCAST_OR_AQE):
        assert_matches_sql(query(spark, awkward_dir), query, awkward_dir)
