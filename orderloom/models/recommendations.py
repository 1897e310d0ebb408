"""Recommend products based on category preference and product popularity.

A product's score is the probability that the customer orders it next: their category preference,
smoothed towards the shop-wide prior, multiplied by the product's share of that category's buyers.

The result is exact without scoring each customer against the full catalogue. Scores are monotonic
in popularity within a category, and across all categories the customer has never purchased from.
The only candidates needed are therefore the most popular unpurchased products in each of the
customer's categories and in the shop overall.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from orderloom.functions.dates import timestamp_literal
from orderloom.operators.joins import lookup_join
from orderloom.session import materialize

# Weight of the shop-wide prior, expressed as an equivalent number of customer orders.
PRIOR_ORDERS = 2.0

_GLOBAL_SCOPE = "shop"


def recommend_products(orders: DataFrame, as_of: date, top_k: int = 5) -> DataFrame:
    """Recommend the ``top_k`` unpurchased products per customer, using orders before ``as_of``.

    ``is_hit`` indicates whether the customer ordered the product on or after ``as_of``.
    """
    is_past = col("order_timestamp") < timestamp_literal(as_of)
    join_keys = ["customer_id", "product_name"]
    purchases = materialize(
        orders.dropna(subset="product_name")
        .groupBy(*join_keys, "category", is_past.alias("is_past"))
        .agg(count("*").alias("orders"))
    )
    holdout = purchases.filter(~col("is_past")).select(
        *join_keys, lit(True).alias("is_hit")
    )
    return (
        recommend_top_products(purchases.filter("is_past"), top_k)
        .join(holdout.distinct(), join_keys, "left")
        .select("customer_id", "slot", "product_name", "score", "is_hit")
        .fillna({"is_hit": False})
    )


def recommend_top_products(history: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products for each customer.

    ``history`` holds an ``orders`` count per customer, product and category.
    """
    rankings = materialize(_rank_by_popularity(history))
    customer_id = col("customer_id")
    product_ranks = rankings.select("product_name", "chart", "place")
    ranked_purchases = lookup_join(
        history, product_ranks, ["product_name"], "inner", customer_id
    )
    # With n products purchased, the first top_k + n ranks contain at least top_k unpurchased ones.
    top_ranks = sequence(lit(1), size("places") + top_k)
    unpurchased_ranks = F.slice(array_except(top_ranks, "places"), 1, top_k)
    customer_window = Window.partitionBy("customer_id")
    candidates = (
        ranked_purchases.groupBy("customer_id", "chart")
        .agg(F.sum("orders").alias("orders"), collect_set("place").alias("places"))
        .withColumn("all_orders", F.max("orders").over(customer_window))
        .select(
            "customer_id",
            "chart",
            "orders",
            "all_orders",
            explode(unpurchased_ranks).alias("place"),
        )
        .transform(lookup_join, rankings, ["chart", "place"], "inner", customer_id)
    )
    category_orders = when(col("chart") != _GLOBAL_SCOPE, col("orders")).otherwise(0)
    expected_orders = category_orders * col("category_share") + PRIOR_ORDERS * col(
        "shop_share"
    )
    score_window = customer_window.orderBy(desc("score"), "product_name")
    return (
        candidates.groupBy("customer_id", "product_name")
        .agg(F.max(expected_orders / (col("all_orders") + PRIOR_ORDERS)).alias("score"))
        .withColumn("slot", row_number().over(score_window))
        .filter(col("slot") <= top_k)
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Rank each product by buyer count, both shop-wide and within its primary category.

    ``chart`` identifies the ranking scope and ``place`` is the rank within it.
    """
    buyer_counts = history.groupBy("product_name", "category").agg(
        count("*").alias("listed_buyers")
    )
    products = buyer_counts.groupBy("product_name").agg(
        max_by("category", struct("listed_buyers", "category")).alias("category"),
        F.sum("listed_buyers").alias("buyers"),
    )
    buyers = col("buyers")
    scopes = array(lit(_GLOBAL_SCOPE), concat_ws(":", lit("category"), "category"))
    popularity_window = Window.partitionBy("chart").orderBy(
        buyers.desc(), "product_name"
    )
    return (
        products.select(
            "*",
            (buyers / F.sum(buyers).over(Window.partitionBy("category"))).alias(
                "category_share"
            ),
            (buyers / history.count()).alias("shop_share"),
        )
        .withColumn("chart", explode(scopes))
        .withColumn("place", row_number().over(popularity_window))
        .drop("buyers", "category")
    )
