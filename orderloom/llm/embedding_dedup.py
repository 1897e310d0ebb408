"""Find near-duplicate vectors: retrieve candidates by binary code, verify by cosine similarity.

Only short codes are shuffled to the hash buckets. Within a bucket, codes that are close in Hamming
distance form a candidate group, and original vectors are compared only within a group. A bucket too
large for one task skips the Hamming filter and is compared as a single group, tile by tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    exists,
    explode,
    first,
    forall,
    lit,
    mode,
    size,
    when,
    xxhash64,
)

from orderloom.llm.arrays import concat_ranges, component_roots
from orderloom.llm.binary_codes import (
    SKETCH_BITS,
    Quantiser,
    fit_quantiser,
    normalise_rows,
)
from orderloom.llm.linking import (
    BLOCK_ITEMS,
    distinct_items,
    assign_components,
    link_groups,
)
from orderloom.llm.steps import hash_uniform, map_batches, store, store_narrow_table
from orderloom.llm.words import text_bytes


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.99,
    sample_rows: int = 4096,
    seed: int = 0,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's integer id, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has
    that id). Other columns are ignored.

    No pair below the threshold is linked. Recall is about ``recall`` for pairs at the threshold and
    higher for more similar pairs. The codes are learned from at most ``sample_rows`` distinct
    vectors; all rows are indexed. Identical vectors, including duplicate rows, always link, and
    vectors of different dimensions never do. A row is never linked if its id is null, or its vector
    is null, empty, zero or contains a null or non-finite value.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    row_id = col(id_column).cast("long")
    vector = col(vector_column)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = row_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    digest = concat_ws(" ", *[xxhash64(lit(salt), vector) for salt in range(2)])
    rows = vectors.select(
        row_id.alias("id"),
        when(is_valid, digest).alias("digest"),
        vector.alias("values"),
    )
    items = distinct_items(rows, first("values").alias("values")).drop("digest")
    items = store(items.withColumn("size", size("values").cast("long")))

    quantiser = _fit_quantiser_on_sample(items, threshold, recall, sample_rows, seed)
    memberships = _candidate_groups(items, quantiser, block_items)
    links = link_groups(
        items, memberships, partial(_meets_cosine_threshold, threshold), block_items
    )
    labelled = assign_components(rows.drop("values"), links)
    is_kept = col("id").eqNullSafe(col("component_id"))
    return labelled.withColumn("kept", is_kept).withColumnRenamed("id", id_column)


def _to_unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalised matrix rows."""
    columns = concat_ranges(0, vectors.value_lengths().to_numpy())
    rows = vectors.value_parent_indices().to_numpy()
    in_bounds = columns < width
    matrix = np.zeros((len(vectors), width))
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return normalise_rows(matrix)


def _fit_quantiser_on_sample(
    items: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> Quantiser:
    """Fit a quantiser on a sample of ``items``, using the most common vector dimension."""
    count, width = items.agg(F.count("*"), mode("size", deterministic=True)).first()
    if not count:
        return Quantiser(np.zeros(1), np.ones((1, SKETCH_BITS)))
    sample_key = hash_uniform(col("id"), seed)
    # Downsample first so that each task does not contribute a full sample to the top-k.
    downsampled = items.filter(sample_key < (2 * sample_rows + 64) / count)
    sample = (
        downsampled.orderBy(sample_key).limit(sample_rows).select("values").toArrow()
    )
    unit_vectors = _to_unit_vectors(sample["values"].combine_chunks(), width)
    return fit_quantiser(unit_vectors, count, threshold, recall, seed)


def _candidate_groups(
    items: DataFrame, quantiser: Quantiser, block_items: int
) -> DataFrame:
    """Return candidate group memberships (id, size, leader) from the hash buckets."""

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        codes = quantiser.codes(
            _to_unit_vectors(batch["values"], len(quantiser.centre))
        )
        sketches = np.packbits(codes[:, :SKETCH_BITS], axis=1)
        yield {
            "id": batch["id"],
            "size": batch["size"],
            "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
            "keys": pa.array(list(quantiser.keys(codes)), pa.list_(pa.int64())),
        }

    encoded = store(
        map_batches(
            items, encode, "id long, size long, sketch binary, keys array<long>"
        )
    )
    postings = encoded.select("id", "size", "sketch", explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("rows")
    )
    oversized_buckets = store_narrow_table(buckets.filter(col("rows") > block_items))
    filtered = (
        postings.join(oversized_buckets, "key", "left_anti")
        .groupBy("key")
        .applyInArrow(
            lambda bucket: _hamming_groups(bucket, quantiser.radius),
            "id long, size long, leader long",
        )
    )
    return filtered.union(
        postings.join(oversized_buckets, "key").select(filtered.columns)
    )


def _hamming_groups(bucket: pa.Table, radius: int) -> pa.Table:
    bucket = bucket.sort_by("id")
    _, sketch_bytes = text_bytes(bucket["sketch"].combine_chunks())
    distances = np.zeros((len(bucket),) * 2, np.int16)
    for chunk in sketch_bytes.view(np.uint64).reshape(len(bucket), -1).T:
        distances += np.bitwise_count(chunk[:, None] ^ chunk)
    in_radius = distances <= radius
    leaders = bucket["id"].take(
        component_roots(len(bucket), *np.nonzero(np.triu(in_radius, 1)))
    )
    grouped = bucket.select(["id", "size"]).append_column("leader", leaders)
    return grouped.filter(in_radius.sum(axis=1) > 1)


def _meets_cosine_threshold(
    threshold: float, left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    is_similar = np.zeros((len(left), len(right)), bool)
    left_widths = left.value_lengths().to_numpy()
    right_widths = right.value_lengths().to_numpy()
    for width in np.intersect1d(left_widths, right_widths):
        rows = np.flatnonzero(left_widths == width)
        columns = np.flatnonzero(right_widths == width)
        cosines = (
            _to_unit_vectors(left.take(rows), width)
            @ _to_unit_vectors(right.take(columns), width).T
        )
        is_similar[np.ix_(rows, columns)] = cosines >= threshold
    return is_similar
