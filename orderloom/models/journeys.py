"""Rank products by weighted PageRank over the graph of customers' consecutive purchases.

PageRank is computed by power iteration. Edges are partitioned by source once. Each iteration joins
the scores to the edges and sums the contributions for each target.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, nullif, when

from orderloom.operators.ordered import last_before, scan_by_key
from orderloom.session import cached, materialize, target_parallelism


def build_purchase_edges(orders: DataFrame) -> DataFrame:
    """Count how often customers purchased ``target`` directly after ``source``.

    First purchases and consecutive repeats have a null ``source``, so every product is included.
    """
    purchases = orders.select(
        "customer_id", "order_timestamp", "order_id", "product_name"
    )
    transitions = scan_by_key(
        purchases.dropna(subset="product_name"),
        ["customer_id"],
        ["order_timestamp", "order_id"],
        previous=last_before(col("product_name")),
    )
    source = nullif(col("previous"), col("product_name"))
    return transitions.groupBy(
        source.alias("source"), col("product_name").alias("target")
    ).agg(count("*").alias("weight"))


def compute_product_pagerank(
    orders: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Compute each product's in/out edge weights and PageRank over ``build_purchase_edges``.

    Scores are materialised and normalised to sum to 1 after each pass, until their L1 change is
    below ``tolerance``. Raises ``RuntimeError`` if they do not converge within twice the number of
    iterations expected for ``damping``.
    """
    edges = materialize(build_purchase_edges(orders))
    products = materialize(_sum_edge_weights(edges))
    score = col("score")
    is_dangling = (col("out_weight") == 0).cast("int")
    num_products, dangling_mass = products.agg(count("*"), avg(is_dangling)).first()
    ranks = products.withColumn("score", lit(1 / max(num_products, 1)))
    if not num_products:
        return ranks

    with cached(_transition_probabilities(edges, products, damping)) as transitions:
        for _ in range(
            2 * math.ceil(math.log(tolerance / 2, damping) / steps_per_pass)
        ):
            # Redistribute the score of dangling nodes uniformly, as part of the teleport term.
            teleport = (1 - damping + damping * dangling_mass) / num_products
            scores = ranks.select(col("product_name").alias("source"), score)
            for _ in range(steps_per_pass):
                contributions = transitions.join(scores, "source").groupBy(
                    col("target").alias("source")
                )
                scores = contributions.agg(
                    (teleport + F.sum(score * col("chance"))).alias("score")
                )
            previous_ranks = ranks.withColumnRenamed("score", "before")
            updated_ranks = materialize(
                previous_ranks.join(
                    scores.toDF("product_name", "score"), "product_name"
                )
            )
            total_score, dangling_mass, l1_delta = updated_ranks.agg(
                F.sum(score),
                F.sum(score * is_dangling) / F.sum(score),
                F.sum(F.abs(score - col("before"))),
            ).first()
            ranks = updated_ranks.withColumn("score", score / total_score).drop(
                "before"
            )
            if l1_delta < tolerance:
                return ranks
    raise RuntimeError(f"The journey ranks still move by {l1_delta:.1e} in a pass.")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    weight = when(col("source").isNotNull(), col("weight"))
    incoming = edges.select("target", weight).toDF("product_name", "in_weight")
    outgoing = (
        edges.dropna().select("source", weight).toDF("product_name", "out_weight")
    )
    return (
        incoming.unionByName(outgoing, allowMissingColumns=True)
        .groupBy("product_name")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
        .fillna(0)
    )


def _transition_probabilities(
    edges: DataFrame, products: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability.

    Zero-probability self-loops keep products with no incoming edges from being dropped.
    """
    sources = products.withColumnRenamed("product_name", "source")
    probability = (damping * col("weight") / col("out_weight")).alias("chance")
    transitions = edges.join(sources, "source").select("source", "target", probability)
    self_loops = sources.select("source", "source", lit(0.0))
    return transitions.union(self_loops).repartition(
        target_parallelism(edges.sparkSession), "source"
    )
