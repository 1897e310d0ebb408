"""Product affinity based on co-purchase counts.

Given the binary customer-by-product matrix X, the shared buyer counts for all pairs are X^T X.
Enumerating pairs is quadratic in each customer's purchases, so block matrix multiplication is used
instead: products are partitioned into tiles and customers into shards, and each task multiplies one
shard for a pair of tiles. Task memory is bounded by the block size, and only non-zero partial sums
are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from orderloom.operators.joins import fits_broadcast, lookup_join
from orderloom.session import materialize, target_parallelism

TILE_PRODUCTS = 1024
SHARD_CUSTOMERS = 16_384

_ROWS_PER_STEP = 2048


def product_affinity(
    orders: DataFrame,
    min_buyers: int = 3,
    tile_products: int = TILE_PRODUCTS,
    shard_customers: int = SHARD_CUSTOMERS,
) -> DataFrame:
    """Compute lift for every product pair with at least ``min_buyers`` shared buyers."""
    purchases = materialize(
        orders.select("customer_id", "product_name").dropna().distinct()
    )
    num_customers, num_products = purchases.agg(
        count_distinct("customer_id"), count_distinct("product_name")
    ).first()

    # Prune products with fewer than min_buyers buyers, since none of their pairs can qualify.
    tile = pmod(
        F.hash("product_name"), lit(math.ceil(num_products / tile_products) or 1)
    )
    catalogue = materialize(
        purchases.groupBy("product_name")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_buyers)
        .withColumn("tile", tile)
        .withColumn(
            "slot",
            row_number().over(Window.partitionBy("tile").orderBy("product_name")),
        )
    )
    tiled_purchases = lookup_join(
        purchases, catalogue, ["product_name"], "inner", col("customer_id")
    )
    num_shards = max(
        math.ceil(num_customers / shard_customers),
        target_parallelism(orders.sparkSession),
    )
    pairs = _count_shared_buyers(tiled_purchases, num_shards)
    pairs = pairs.filter(col("shared_buyers") >= min_buyers)

    product_lookup = catalogue.select("tile", "slot", struct("product_name", "buyers"))
    if fits_broadcast(catalogue):
        product_lookup = broadcast(product_lookup)
    for side in ("left", "right"):
        join_keys = [f"{side}_tile", f"{side}_slot"]
        pairs = pairs.join(product_lookup.toDF(*join_keys, side), join_keys)
    product_a = least("left", "right")
    product_b = greatest("left", "right")
    return pairs.select(
        product_a["product_name"].alias("product_a"),
        product_b["product_name"].alias("product_b"),
        "shared_buyers",
        product_a["buyers"].alias("buyers_a"),
        product_b["buyers"].alias("buyers_b"),
        (
            col("shared_buyers")
            / product_a["buyers"]
            * num_customers
            / product_b["buyers"]
        ).alias("lift"),
    )


def _count_shared_buyers(tiled_purchases: DataFrame, num_shards: int) -> DataFrame:
    """Return non-zero entries above the diagonal of X^T X, keyed by each side's tile and slot."""
    baskets = tiled_purchases.groupBy("customer_id", "tile").agg(collect_list("slot"))
    blocks = (
        baskets.toDF("customer_id", "left_tile", "left")
        .join(baskets.toDF("customer_id", "right_tile", "right"), "customer_id")
        .filter(col("left_tile") <= col("right_tile"))
        .withColumn("shard", pmod(xxhash64("customer_id"), lit(num_shards)))
        .drop("customer_id")
    )

    def multiply_block(block: pa.Table) -> pa.Table:
        def encode_multi_hot(slots: pa.ListArray, width: int) -> np.ndarray:
            matrix = np.zeros((len(slots), width), np.float32)
            matrix[
                np.repeat(np.arange(len(slots)), slots.value_lengths()), slots.flatten()
            ] = 1
            return matrix

        left = block["left"].combine_chunks()
        right = block["right"].combine_chunks()
        left_tile = block["left_tile"][0]
        right_tile = block["right_tile"][0]
        height = np.max(left.flatten()) + 1
        width = np.max(right.flatten()) + 1
        pair_counts = np.zeros((height, width), np.int64)
        for offset in range(0, len(block), _ROWS_PER_STEP):
            rows = slice(offset, offset + _ROWS_PER_STEP)
            batch_counts = encode_multi_hot(left[rows], height).T @ encode_multi_hot(
                right[rows], width
            )
            pair_counts += batch_counts.astype(np.int64)
        if left_tile == right_tile:
            pair_counts = np.triu(pair_counts, 1)
        left_slot, right_slot = np.nonzero(pair_counts)
        return pa.table(
            {
                "left_tile": pa.repeat(left_tile, len(left_slot)),
                "left_slot": left_slot.astype(np.int32),
                "right_tile": pa.repeat(right_tile, len(left_slot)),
                "right_slot": right_slot.astype(np.int32),
                "buyers": pair_counts[left_slot, right_slot],
            }
        )

    pair_keys = ["left_tile", "left_slot", "right_tile", "right_slot"]
    schema = ", ".join([*[f"{name} int" for name in pair_keys], "buyers long"])
    partial_sums = blocks.groupBy("left_tile", "right_tile", "shard").applyInArrow(
        multiply_block, schema
    )
    return partial_sums.groupBy(pair_keys).agg(F.sum("buyers").alias("shared_buyers"))
