"""Validate exact models against brute-force results and the others against held-out orders."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, explode, lit, sequence, to_date, when

from orderloom.models import (
    affinity,
    demand,
    forecast,
    insights,
    journeys,
    recommendations,
)
from orderloom.models.clusters import MEAN_FEATURES, customer_clusters
from orderloom.models.repeat_purchase import repeat_purchase
from orderloom.operators.quality import current_orders
from orderloom.queries import customers, products, sales
from orderloom.queries.inputs import read_orders
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.rows import make_event, make_df

NEW_YEAR = date(2025, 1, 1)
FORECAST_START = date(2025, 1, 18)


def group_by_customer(orders):
    return plain.group_by(orders, lambda order: order["customer_id"])


def read_orders_with_product_name(data_dir):
    return [
        order
        for order in plain.read_feed_orders(data_dir)
        if order["product_name"] is not None
    ]


def is_large(orders):
    return len(orders) >= 5000


def assert_page_rank(result_df, orders):
    names = sorted({order["product_name"] for order in orders})
    index = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names),) * 2)
    for customer_orders in group_by_customer(orders).values():
        for earlier, later in pairwise(
            sorted(customer_orders, key=lambda o: (o["at"], o["order_id"]))
        ):
            weights[index[earlier["product_name"]], index[later["product_name"]]] += 1
    np.fill_diagonal(weights, 0)
    transition_matrix = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(names)) - 0.85 * transition_matrix.T, np.ones(len(names))
    )
    assert_rows(
        result_df, zip(names, weights.sum(0), weights.sum(1), scores / scores.sum())
    )


def test_pagerank_matches_closed_form_solution(spark, data_dir):
    assert_page_rank(
        products.product_journey_rank(spark, data_dir),
        read_orders_with_product_name(data_dir),
    )


@pytest.mark.parametrize("journeys_made", [["abc", "ac", "d", "ee"], ["a", "b"]])
def test_pagerank_handles_dangling_and_isolated_nodes(spark, journeys_made):
    purchases = [(journey, product) for journey in journeys_made for product in journey]
    events = [
        make_event(n, customer_id=c, product_name=p)
        for n, (c, p) in enumerate(purchases)
    ]
    orders_df = current_orders(make_df(spark, "order_events", events))
    ranks_df = journeys.compute_product_pagerank(orders_df)
    assert_page_rank(ranks_df, plain.get_latest_valid_orders(events))


def test_pagerank_is_independent_of_steps_per_pass(spark, awkward_dir):
    ranks_df = journeys.compute_product_pagerank(
        read_orders(spark, awkward_dir), steps_per_pass=9
    )
    assert_page_rank(ranks_df, read_orders_with_product_name(awkward_dir))


def test_affinity_is_independent_of_block_size(spark, awkward_dir):
    orders_df = read_orders(spark, awkward_dir)
    pairs_df = affinity.product_affinity(orders_df, tile_products=4, shard_customers=7)
    assert_matches_sql(pairs_df, products.product_affinity, awkward_dir)


def test_demand_smoothing_handles_sparse_series_spanning_centuries(spark):
    events = [make_event(1, order_date="1700-01-01"), make_event(2, quantity=10)]
    smoothed_df = demand.demand_smoothing(
        current_orders(make_df(spark, "order_events", events))
    )
    num_days = (date(2024, 11, 27) - date(1700, 1, 1)).days + 1
    assert_rows(smoothed_df, [("Kettle", num_days, 3.0, 0.3, 29.4)])


def test_forecast_beats_seasonal_naive_baseline_and_interval_covers_actuals(
    spark, data_dir
):
    orders = [
        order
        for order in plain.read_feed_orders(data_dir)
        if order["category"] is not None
    ]
    revenue = Counter()
    for order in orders:
        day_offset = (plain.day_of(order) - FORECAST_START).days
        revenue[order["category"], day_offset] += order["total_amount"]
    expected = [
        (
            name,
            FORECAST_START + timedelta(n),
            revenue[name, n],
            revenue[name, n % 7 - 7],
        )
        for name in {category for category, day_offset in revenue if day_offset < 0}
        for n in range(14)
    ]
    result_df = sales.revenue_forecast(spark, data_dir)
    assert_rows(result_df.select(result_df.columns[:4]), expected)

    rows = result_df.collect()
    assert all(
        0 <= r.lower_bound <= r.forecast_revenue <= r.upper_bound < np.inf for r in rows
    )
    if is_large(orders):
        absolute_error = sum(abs(r.forecast_revenue - r.actual_revenue) for r in rows)
        assert absolute_error < 0.9 * sum(
            abs(r.baseline_revenue - r.actual_revenue) for r in rows
        )
        assert (
            np.mean([r.lower_bound <= r.actual_revenue <= r.upper_bound for r in rows])
            > 0.7
        )


def test_clusters_are_compact_and_converged(spark, data_dir):
    orders = plain.read_feed_orders(data_dir)
    expected = [
        (
            customer,
            len(customer_orders),
            *[
                np.mean([o[field] or 0 for o in customer_orders])
                for field in MEAN_FEATURES.values()
            ],
        )
        for customer, customer_orders in group_by_customer(orders).items()
    ]
    result_df = customers.customer_clusters(spark, data_dir)
    assert_rows(result_df.drop("cluster_id"), expected)
    if is_large(orders):
        matrix = np.array([row[1:] for row in result_df.collect()])
        features, labels = np.c_[np.log(matrix[:, :2]), matrix[:, 2:5]], matrix[
            :, 5
        ].astype(int)
        features = (features - features.mean(0)) / features.std(0)
        assert set(labels) == set(range(5))
        centroids = np.array([features[labels == label].mean(0) for label in range(5)])
        assert ((features - centroids[labels]) ** 2).sum() < 0.55 * (features**2).sum()
        assert (
            np.mean(((features[:, None] - centroids) ** 2).sum(2).argmin(1) == labels)
            > 0.98
        )


def test_identical_customers_share_one_cluster(spark):
    events = [make_event(n, customer_id=str(n), total_amount=0.1) for n in range(7)]
    result_df = customer_clusters(
        current_orders(make_df(spark, "order_events", events))
    )
    assert result_df.select("cluster_id").distinct().count() == 1


def test_repeat_purchase_model_beats_constant_baseline(spark, data_dir):
    orders = plain.read_feed_orders(data_dir)
    expected = []
    for customer, customer_orders in group_by_customer(orders).items():
        day_offsets = [
            (plain.day_of(order) - NEW_YEAR).days for order in customer_orders
        ]
        if past_offsets := [day for day in day_offsets if day < 0]:
            expected.append(
                (
                    customer,
                    len(past_offsets),
                    -max(past_offsets),
                    any(0 <= day < 28 for day in day_offsets),
                )
            )
    result_df = customers.repeat_purchase_model(spark, data_dir)
    assert_rows(result_df.drop("return_probability"), expected)

    rows = result_df.collect()
    assert all(0 <= row.return_probability <= 1 for row in rows)
    if is_large(orders):
        brier_score = np.mean(
            [(row.return_probability - row.did_return) ** 2 for row in rows]
        )
        assert brier_score < 0.85 * np.var([row.did_return for row in rows])


def score_unpurchased_products(history):
    purchases = {(o["customer_id"], o["product_name"], o["category"]) for o in history}
    listing_buyers = Counter(purchase[1:] for purchase in purchases)
    buyer_counts = Counter()
    primary_category = {}
    category_buyers = Counter()
    for product, category in sorted(
        listing_buyers, key=lambda k: (listing_buyers[k], k[1] is not None, k[1])
    ):
        buyer_counts[product] += listing_buyers[product, category]
        primary_category[product] = category
    for product, count in buyer_counts.items():
        category_buyers[primary_category[product]] += count

    prior = recommendations.PRIOR_ORDERS
    total_buyers = buyer_counts.total()
    for customer, customer_orders in group_by_customer(history).items():
        category_counts = Counter(
            primary_category[order["product_name"]] for order in customer_orders
        )
        weights = {
            c: category_counts[c] / count + prior / total_buyers
            for c, count in category_buyers.items()
        }
        candidates = buyer_counts.keys() - {
            order["product_name"] for order in customer_orders
        }
        yield customer, {
            p: buyer_counts[p]
            * weights[primary_category[p]]
            / (len(customer_orders) + prior)
            for p in candidates
        }


def test_recommendations_match_exact_top_five_and_beat_popularity_baseline(
    spark, data_dir
):
    orders = read_orders_with_product_name(data_dir)
    history = [order for order in orders if plain.day_of(order) < NEW_YEAR]
    holdout = {
        (o["customer_id"], o["product_name"])
        for o in orders
        if plain.day_of(o) >= NEW_YEAR
    }
    buyer_counts = Counter(
        name for _, name in {(o["customer_id"], o["product_name"]) for o in history}
    )
    rows = products.product_recommendations(spark, data_dir).orderBy("slot").collect()
    recs_by_customer = plain.group_by(rows, lambda row: row.customer_id)

    best_seller_hits = 0
    for customer, scores in score_unpurchased_products(history):
        recs, top_scores = (
            recs_by_customer.pop(customer, []),
            sorted(scores.values(), reverse=True)[:5],
        )
        assert [row.slot for row in recs] == list(range(1, len(top_scores) + 1))
        assert len({row.product_name for row in recs}) == len(top_scores)
        assert [row.score for row in recs] == pytest.approx(top_scores)
        assert [scores[row.product_name] for row in recs] == pytest.approx(top_scores)
        best_sellers = sorted(scores, key=lambda name: (-buyer_counts[name], name))[:5]
        best_seller_hits += sum((customer, name) in holdout for name in best_sellers)
    assert not recs_by_customer
    assert all(
        row.is_hit == ((row.customer_id, row.product_name) in holdout) for row in rows
    )
    if is_large(orders):
        assert sum(row.is_hit for row in rows) > 1.3 * best_seller_hits


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (forecast.revenue_forecast, FORECAST_START, "actual_revenue"),
        (repeat_purchase, NEW_YEAR, "did_return"),
        (recommendations.recommend_products, NEW_YEAR, "is_hit"),
    ],
)
def test_predictions_are_independent_of_future_orders_and_partitioning(
    spark, sample_dir, model, cutoff, outcome
):
    orders_df = read_orders(spark, sample_dir)
    history_df = orders_df.filter(to_date("order_timestamp") < cutoff).repartition(5)
    with_future, without_future = (
        model(df, cutoff).drop(outcome).collect() for df in (orders_df, history_df)
    )
    assert sorted(with_future) == sorted(without_future)


def test_partitioning_does_not_affect_clusters(spark, sample_dir):
    orders_df = read_orders(spark, sample_dir)
    assert_rows(
        customer_clusters(orders_df.repartition(5)),
        customer_clusters(orders_df).collect(),
    )


def test_insights_detect_injected_patterns_and_ignore_uniform_dimensions(spark):
    monday = datetime(2024, 9, 30)
    daily_counts = defaultdict(
        lambda: 200, {("Toys", day): 500 for day in range(28, 35)}
    )
    daily_counts |= {("Garden", day): 100 + 3 * day for day in range(70)}
    daily_rows = [
        (
            monday + timedelta(day),
            category,
            4 if day == 50 else daily_counts[category, day],
        )
        for day in range(70)
        for category in ("Bath", "Garden", "Toys")
    ]
    orders_df = spark.createDataFrame(
        daily_rows, ["order_timestamp", "category", "orders"]
    ).select(
        "*",
        explode(sequence(lit(1), "orders")).alias("n"),
        lit(10.0).alias("total_amount"),
    )
    uniform_device_df = orders_df.withColumn("device_type", col("n") % 2)
    rows = (
        insights.auto_insights(uniform_device_df, ["category", "device_type"])
        .orderBy("score")
        .collect()
    )

    assert "device_type" not in {row.dimension for row in rows}
    top_headlines = {row.kind: row.headline for row in rows}
    assert top_headlines["unusual_day"].startswith("Orders fell to 12 on 2024-11-19")
    assert (
        "Toys (category) took 56.0% of the orders in the week"
        in top_headlines["share_shift"]
    )
    assert top_headlines["trend"].startswith("Garden (category) grew")
    leaders = {
        row.period_start.month: row.dimension_value
        for row in rows
        if row.kind == "leader"
    }
    assert leaders == {10: "Toys", 12: "Garden"}


def test_insights_report_outage_missing_category_order_value_spike_and_member_surge(
    spark,
):
    day = (col("id") / 240).cast("int")
    order_index = col("id") % 240
    orders_df = spark.range(70 * 240).filter(
        (day != 10) & ~(day.between(21, 27) & (order_index % 3 == 0))
    )
    orders_df = orders_df.select(
        date_add(lit(date(2024, 9, 30)), day)
        .cast("timestamp")
        .alias("order_timestamp"),
        when(order_index % 3 == 0, "Toys").otherwise("Bath").alias("category"),
        ((order_index < 60) | day.between(56, 62)).alias("is_prime_member"),
        ((10.0 + order_index % 5) * when(day == 40, 10).otherwise(1)).alias(
            "total_amount"
        ),
    )
    headlines = "\n".join(
        row.headline for row in insights.auto_insights(orders_df).collect()
    )
    assert "Orders fell to 0 on 2024-10-10" in headlines
    assert (
        "Toys (category) took 0.0% of the orders in the week of 2024-10-21" in headlines
    )
    assert "Revenue jumped to 28800 on 2024-11-09" in headlines
    assert (
        "The shop had a typical order of 119.16 in the day of 2024-11-09" in headlines
    )
    assert (
        "true (is prime member) took 100.0% of the orders in the week of 2024-11-25"
        in headlines
    )


@pytest.mark.parametrize("pause", [28, 29, 200])
def test_insights_report_outages_of_any_length_and_ignore_gaps_from_misdated_orders(
    spark, pause
):
    monday = datetime(2024, 9, 30)
    daily_counts = dict.fromkeys([*range(42), *range(42 + pause, 84 + pause)], 100)
    misdated_counts = {-20_000: 100, -400: 1, -399: 1, -398: 1, 900: 1}
    daily_rows = [
        (monday + timedelta(day), "Toys", 10.0, n)
        for day, n in (daily_counts | misdated_counts).items()
    ]
    orders_df = spark.createDataFrame(
        daily_rows, ["order_timestamp", "category", "total_amount", "n"]
    )
    orders_df = orders_df.withColumn("n", explode(sequence(lit(1), "n")))
    zero_insights = [
        row for row in insights.auto_insights(orders_df).collect() if row.observed == 0
    ]

    outages = [row for row in zero_insights if row.kind == "outage"]
    if pause == 28:
        assert (
            not outages
            and sum(row.kind == "unusual_day" for row in zero_insights) == 28
        )
    else:
        assert [(r.period_start, r.expected) for r in zero_insights] == [
            (date(2024, 11, 11), 100 * pause)
        ]
        assert f"no orders for {pause} days from 2024-11-11" in outages[0].headline


def test_every_insight_has_headline_and_significant_score(spark, data_dir):
    rows = sales.dashboard_auto_insights(spark, data_dir).collect()
    assert rows or not is_large(plain.read_feed_orders(data_dir))
    assert len({row[:5] for row in rows}) == len(rows)
    assert all(row.headline.endswith(".") and 4 <= row.score < np.inf for row in rows)
