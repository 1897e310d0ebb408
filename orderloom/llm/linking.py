"""Link counts and connected components from candidate groups, without materialising the pairs.

An index assigns each item to candidate groups, each keyed by a ``leader``. Group members are
compared pairwise within tasks, which emit only a link count and one spanning edge per member. To
handle skew, large groups are split into blocks, and each pair of blocks (a *tile*) is processed
independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.arrays import component_roots
from orderloom.llm.overlaps import intersection_sizes
from orderloom.llm.steps import store, store_narrow_table

BLOCK_ITEMS = 1024
_BLOCK_VALUES = 256 * 1024

LinkPredicate = Callable[[pa.ListArray, pa.ListArray], np.ndarray]


def distinct_items(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate by non-null ``digest``, keeping the minimum ``id`` and counting ``copies``."""
    return (
        rows.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"), *extra_aggs)
    )


def link_groups(
    items: DataFrame,
    memberships: DataFrame,
    are_linked: LinkPredicate,
    block_items: int,
) -> DataFrame:
    """Compare the items (id, copies, values) that share a leader in memberships (id, size, leader).

    ``are_linked`` takes the values of two blocks and returns their adjacency matrix. The result has
    columns (id, root, links): an item is connected to each of its roots, and its links sum to the
    total copies of its neighbours. Each pair is counted only under its smallest shared leader.
    """
    members = memberships.groupBy("id", "size").agg(
        collect_set("leader").alias("leaders")
    )
    exploded = store_narrow_table(members).withColumn("leader", explode("leaders"))
    blocks_needed = ceil(
        greatest(count("*") / block_items, F.sum("size") / _BLOCK_VALUES)
    )
    groups = exploded.groupBy("leader").agg(
        least(blocks_needed, count("*")).alias("blocks")
    )

    num_blocks = coalesce("blocks", lit(1))
    tiled = exploded.join(
        store_narrow_table(groups.filter("blocks > 1")), "leader", "left"
    ).select(
        "id",
        "leader",
        F.filter("leaders", lambda other: other < col("leader")).alias("earlier"),
        pmod(xxhash64("id"), num_blocks).alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tiles = tiled.withColumns(tile_keys).join(
        items.select("id", "copies", "values"), "id"
    )
    return store(
        tiles.groupBy("leader", "low", "high").applyInArrow(
            lambda tile: _link_tile(tile, are_linked),
            "id bigint, root bigint, links bigint",
        )
    )


def _link_tile(tile: pa.Table, are_linked: LinkPredicate) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    values = tile["values"].combine_chunks()
    prior_leaders = tile["earlier"].combine_chunks()

    adjacency = are_linked(values.take(left), values.take(right))
    if low == high:
        adjacency = np.triu(adjacency, 1)
    rows, columns = np.nonzero(adjacency)
    roots = component_roots(len(ids), left[rows], right[columns])

    if len(rows) and len(prior_leaders.flatten()):
        adjacency &= (
            intersection_sizes(prior_leaders.take(left), prior_leaders.take(right)) == 0
        )
    links = np.zeros(len(ids), np.int64)
    links[left] += adjacency @ copies[right]
    links[right] += copies[left] @ adjacency
    has_links = links > 0
    return pa.table(
        {"id": ids[has_links], "root": ids[roots[has_links]], "links": links[has_links]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component_id) for a two-column edge list, omitting each component's minimum node.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the
    grandparent (pointer jumping) and all other edges to the parents of their endpoints. The edge
    count never grows, and paths halve until every component is a star around its minimum node.
    """
    edges = _canonicalise_edges(edges.toDF("a", "b").withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = store_narrow_table(
            edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("neighbour", "above"), "neighbour", "left"
        )
        is_parent_edge = col("neighbour") == col("parent")
        edges = _canonicalise_edges(
            joined.select(
                when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
                coalesce("above", "neighbour").alias("b"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
        )
    return edges.select(col("node").alias("id"), col("neighbour").alias("component_id"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges (a, b, moved) from larger to smaller node, then deduplicate and store them."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
    return store_narrow_table(
        edges.filter("a != b").groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
    )


def assign_components(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Replace ``digest`` with ``n_links`` and ``component_id``, derived from the item links.

    Rows with the same digest are linked to each other. Rows with a null digest are singletons.
    """
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    labels = (
        distinct_items(rows)
        .join(link_counts, "id", "left")
        .join(connected_components(links.select("id", "root")), "id", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "id").alias("component_id"),
        )
    )
    defaults = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return (
        rows.join(store_narrow_table(labels), "digest", "left")
        .withColumns(defaults)
        .drop("digest")
    )
