"""Customer segmentation by k-means clustering on purchase behaviour."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    zeroifnull,
)

from orderloom.session import materialize

# Maps each customer feature to the order column it averages.
MEAN_FEATURES = {
    "avg_order_value": "total_amount",
    "avg_quantity": "quantity",
    "avg_discount": "discount_percentage",
    "avg_items_viewed": "items_viewed",
}

# Features are rounded so that floating-point summation order does not affect them.
_DECIMALS = 6
_EPSILON = 1e-12


def customer_clusters(
    orders: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Assign each customer a k-means cluster based on order count and ``MEAN_FEATURES``.

    For clustering, order count and average order value are log-transformed, and all five features
    are standardised. The result includes the untransformed features.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            count("*").alias("order_count"),
            *[
                avg(zeroifnull(field)).alias(name)
                for name, field in MEAN_FEATURES.items()
            ],
        )
    )
    features = [
        log("order_count"),
        log("avg_order_value"),
        *map(col, list(MEAN_FEATURES)[1:]),
    ]
    num_customers, *feature_stats = customers.agg(
        count("*"), *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    if num_customers <= 1:
        return customers.withColumn("cluster_id", lit(0))

    scaled_features = [
        _standardised(feature, *stats)
        for feature, stats in zip(features, feature_stats, strict=True)
    ]
    customer_vectors = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Seeded initialisation samples each partition, so partitioning must depend only on the data.
    # This gives 2 partitions for 10,000 customers, and one per 25,000 customers at scale.
    num_partitions = math.ceil(
        max(math.sqrt(num_customers) / 50, num_customers / 25_000)
    )
    training_data = customer_vectors.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=60, tol=5e-3, predictionCol="cluster_id"
    )
    return (
        k_means.fit(training_data.select("features"))
        .transform(customer_vectors)
        .drop("features")
    )


def _standardised(feature: Column, mean: float, stddev: float) -> Column:
    if stddev <= _EPSILON * max(1.0, abs(mean)):
        return lit(0.0)
    return F.round((feature - mean) / stddev, _DECIMALS)
