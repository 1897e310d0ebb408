"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from orderloom.models import journeys
from orderloom.operators.charts import aggregate_with_subtotals
from orderloom.queries import feed, keyed, lake, monitoring, products, sales
from orderloom.session import cached, materialize
from orderloom.sources.tables import read_table
from orderloom.streaming.subscription import rebatch


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(sales.top_products)
    assert "GreaterThan(total_amount,0.0)" in re.search("PushedFilters: .*", plan)[0]
    read_schema = re.search("ReadSchema: .*", plan)[0]
    assert "product_name" in read_schema and "payment_method" not in read_schema


def test_orders_are_partially_deduplicated_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of(sales.discount_impact)


def test_dates_and_records_are_parsed_once(plan_of):
    assert plan_of(sales.sales_drill_down).count("RLIKE") == 1
    assert (
        plan_of(lake.raw_order_scan).count("from_json(StructField(sequence_number") == 1
    )


def test_recent_errors_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(monitoring.recent_errors)


@pytest.mark.parametrize(
    "query",
    [
        feed.rejected_orders,
        keyed.customer_lookup,
        keyed.keyed_table_check,
        keyed.store_feed_reconciliation,
        lake.raw_order_scan,
        monitoring.alarm_incident_logs,
        products.product_recommendations,
        sales.payment_distribution,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(query))


def test_subtotal_partitions_scale_with_customers_and_dimensions(spark, plan_of):
    def get_partition_count(num_customers, num_dimensions):
        dimensions = {
            f"dimension_{i}": col("customer_id") % 3 for i in range(num_dimensions)
        }
        orders_df = spark.range(num_customers).toDF("customer_id")
        orders_df = orders_df.withColumns(dimensions | {"total_amount": lit(1.0)})
        plan = plan_of(lambda *_: aggregate_with_subtotals(orders_df, list(dimensions)))
        return int(re.search(r"hashpartitioning\(customer_id#\w+, (\d+)\)", plan)[1])

    num_customers = 10_000 * spark.sparkContext.defaultParallelism
    baseline = get_partition_count(num_customers, 8)
    assert get_partition_count(4 * num_customers, 8) > 3 * baseline
    assert get_partition_count(num_customers, 10) > 3 * baseline


def test_rebatch_avoids_range_partitioning_and_materialization(
    spark, sample_dir, plan_of
):
    deliveries_df = read_table(spark, sample_dir, "stream_batches")
    batches_df = rebatch(deliveries_df)
    assert batches_df.inputFiles() == deliveries_df.inputFiles()
    plan = plan_of(lambda *_: batches_df)
    assert not re.search("rangepartitioning|ExistingRDD|InMemoryRelation", plan)


def test_pagerank_uses_multiple_partitions_and_no_python_udfs(plan_of, monkeypatch):
    partition_counts, plans = [], []

    def cached_spy(edges_df):
        partition_counts.append(
            edges_df.select(spark_partition_id()).distinct().count()
        )
        return cached(edges_df)

    def materialize_spy(df):
        plans.append(plan_of(lambda *_: df))
        return materialize(df)

    monkeypatch.setattr(journeys, "cached", cached_spy)
    monkeypatch.setattr(journeys, "materialize", materialize_spy)
    plans.append(plan_of(products.product_journey_rank))
    assert len(partition_counts) == 1 and partition_counts[0] > 1
    assert not re.search("InPandas|InArrow|EvalPython", "".join(plans))
