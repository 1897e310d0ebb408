"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The join uses prefix filtering: with shingles sorted by ascending document frequency, two similar
sets share at least one shingle in their *prefixes*, and two if the prefixes are extended by one.
Candidate generation depends on set size:

* A small set enumerates all two-element subsets of its prefix and uses them as join keys. A pair is
  selective even if both shingles are common, but the number of pairs is quadratic.
* A large set scans the inverted lists of its prefix, and every set in them is a candidate. The
  number of lookups is linear in its size, but the cost grows with the length of the lists.

The size boundary minimises the combined cost, estimated from the data. Candidates are verified
exactly. Beforehand, identical sets are deduplicated, and sets with too many shingles that occur in
no other set are pruned, as they cannot reach the threshold.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from orderloom.llm.linking import (
    BLOCK_ITEMS,
    distinct_items,
    assign_components,
    link_groups,
)
from orderloom.llm.overlaps import intersection_sizes
from orderloom.llm.steps import map_batches, store, store_narrow_table
from orderloom.llm.words import shingle_sets
from orderloom.operators.joins import broadcast_if_small, anti_join

# Shuffling a row costs about as much as scanning this many inverted list entries in a task.
_ROW_COST = 400
# Larger sets always use inverted lists, so that the subsets of one set fit in a row.
_MAX_SIZE_BOUNDARY = 4096
# Extra fraction of the hash range checked for singleton shingles, above the minimum for pruning.
_PREFILTER_MARGIN = Fraction(15, 100)

_SUMMARY_SCHEMA = "id bigint, size bigint, digest binary, part array<bigint>"
_SET_SCHEMA = "id bigint, copies bigint, size bigint, values array<bigint>"


class SizeClass(NamedTuple):
    """Cost statistics for sets of similar size under both candidate generation strategies."""

    size: int
    subsets: float
    lookups: float
    entries: float


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    boundary: int | None = None,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and compared ignoring ASCII case. A text with fewer than
    ``width`` words is one shingle. Returns each row's integer id, ``n_shingles``, ``n_links``
    (number of other rows linked directly) and ``component_id`` (the smallest id in its connected
    component). Other columns are ignored.

    Rows without words, text or id are never linked. Duplicate rows link with each other, and an id
    must identify a single text. ``boundary`` overrides the cost-based size boundary and
    ``block_items`` sets the tile size for large groups; neither changes the result.
    """
    similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < similarity <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    prefilter_fraction = min(1, 1 - similarity + _PREFILTER_MARGIN)
    summarise = partial(
        _summarise_shingle_sets,
        width=width,
        last_screened=int(prefilter_fraction * 2**64) - 2**63 - 1,
    )
    summaries = store(map_batches(texts, summarise, _SUMMARY_SCHEMA))

    candidates = texts.join(
        broadcast_if_small(store_narrow_table(_prefilter_sets(summaries, similarity))),
        "id",
    )
    sets = _deduplicate_by_id(
        store(
            map_batches(
                candidates, partial(_build_shingle_sets, width=width), _SET_SCHEMA
            )
        )
    )
    prefixes = store(_prefixes(sets, similarity))
    if boundary is None:
        boundary = choose_size_boundary(_size_classes(prefixes), similarity)

    memberships = _candidate_groups(prefixes, boundary, similarity)
    links = link_groups(
        sets, memberships, partial(_meets_jaccard_threshold, similarity), block_items
    )
    labelled = assign_components(summaries.drop("part"), links)
    return labelled.withColumnsRenamed({"id": id_column, "size": "n_shingles"})


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each connected component of ``jaccard_join``.

    If that row has duplicates, one copy is kept. All unlinked rows are kept.
    """
    labels = jaccard_join(docs, width, threshold, id_column, text_column)
    linked_ids = (
        labels.filter("n_links > 0")
        .groupBy(col(id_column).alias("id"), "component_id")
        .count()
        .withColumn("stays", col("id") == col("component_id"))
    )
    duplicates = store_narrow_table(
        linked_ids.filter(~col("stays") | (col("count") > 1))
    )
    rows = docs.select(col(id_column).alias("id"), struct("*").alias("row"))
    deduped = anti_join(rows, duplicates.select("id"))
    repeated_ids = duplicates.filter("stays").select("id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            rows.join(repeated_ids, "id", "left_semi").dropDuplicates(["id"])
        )
    return deduped.select("row.*")


def _summarise_shingle_sets(
    batch: pa.RecordBatch, width: int, last_screened: int
) -> Iterator[dict]:
    """Yield each set's size, digest and shingle hashes up to and including ``last_screened``."""
    sets = list(shingle_sets(batch["text"], width))
    digests = [
        xxh3_128_digest(shingles) if has_id and len(shingles) else None
        for shingles, has_id in zip(sets, batch["id"].is_valid().to_pylist())
    ]
    samples = [
        shingles[: shingles.searchsorted(last_screened, "right")] for shingles in sets
    ]
    yield {
        "id": batch["id"],
        "size": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "part": pa.array(samples, pa.list_(pa.int64())),
    }


def _build_shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[dict]:
    sets = pa.array(list(shingle_sets(batch["text"], width)), pa.list_(pa.int64()))
    sizes = sets.value_lengths().cast(pa.int64())
    yield {"id": batch["id"], "copies": batch["copies"], "size": sizes, "values": sets}


def _deduplicate_by_id(sets: DataFrame) -> DataFrame:
    """Deduplicate shingle sets by id, shuffling only those with more than one copy."""
    duplicates = sets.filter("copies > 1")
    if duplicates.groupBy("id").count().filter("count > 1").isEmpty():
        return sets
    return sets.filter("copies = 1").union(store(duplicates.dropDuplicates(["id"])))


def _min_overlap(similarity: Fraction) -> Column:
    """Return the minimum overlap a set needs to reach the threshold: ceil(size * similarity)."""
    numerator = col("size") * similarity.numerator + similarity.denominator - 1
    return call_function("div", numerator, lit(similarity.denominator))


def _prefilter_sets(summaries: DataFrame, similarity: Fraction) -> DataFrame:
    """Return the distinct sets (id, copies), pruning those with too many singleton shingles.

    A singleton occurs in only one set. Shingles in the prefilter hash range are counted over all
    sets, so their counts are exact.
    """
    sets = distinct_items(
        summaries, F.first("size").alias("size"), F.first("part").alias("part")
    )
    singleton_counts = (
        sets.select("id", explode("part").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("id"))
        .filter("holders = 1")
        .groupBy("id")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - zeroifnull("private")
    candidates = sets.join(singleton_counts, "id", "left").filter(
        max_overlap >= _min_overlap(similarity)
    )
    return candidates.select("id", "copies")


def _prefixes(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each set's shared-shingle ``prefix``, ``next`` shingle and total list ``entries``."""
    postings = sets.select("id", "size", explode("values").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    sorted_sets = (
        postings.join(store_narrow_table(frequencies), "shingle")
        .groupBy("id", "size")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("shared"))
        .withColumn(
            "length", (F.size("shared") - _min_overlap(similarity) + 1).cast("int")
        )
        .filter("length > 0")
    )
    prefix = F.slice("shared", 1, "length")
    return sorted_sets.select(
        "id",
        "size",
        prefix.shingle.alias("prefix"),
        # Sets with a minimum overlap of one have no next shingle, so they share 0 as a sentinel.
        zeroifnull(get("shared", "length").shingle).alias("next"),
        aggregate(prefix.holders, lit(0.0), lambda acc, x: acc + x).alias("entries"),
    )


def _size_classes(prefixes: DataFrame) -> list[SizeClass]:
    """Aggregate cost statistics into logarithmic size classes, four per power of two."""
    lookups = F.size("prefix").cast("double")
    stats = prefixes.groupBy(floor(4 * log2("size"))).agg(
        F.min("size"),
        F.sum(lookups * (lookups + 1) / 2),
        F.sum(lookups),
        F.sum("entries"),
    )
    return [SizeClass(*row[1:]) for row in stats.collect()]


def choose_size_boundary(classes: Sequence[SizeClass], similarity: Fraction) -> int:
    """Return the cheapest set size at which to switch from subset enumeration to inverted lists."""

    def estimate_cost(boundary: int) -> float:
        small = [c for c in classes if c.size < boundary]
        indexed = [c for c in classes if c.size >= similarity * boundary]
        shuffle_rows = sum(c.subsets for c in small) + sum(c.lookups for c in indexed)
        return _ROW_COST * shuffle_rows + sum(c.entries for c in indexed)

    sizes = sorted(c.size for c in classes if c.size < _MAX_SIZE_BOUNDARY)
    return min([*sizes, _MAX_SIZE_BOUNDARY], key=estimate_cost)


def _candidate_groups(
    prefixes: DataFrame, boundary: int, similarity: Fraction
) -> DataFrame:
    """Group sets that share a subset or an inverted list, using the smallest id as the leader."""
    subsets = flatten(
        transform(
            array_append("prefix", col("next")),
            lambda second, index: transform(
                F.slice("prefix", 1, index), lambda first: xxhash64(first, second)
            ),
        )
    )
    empty_array = array().cast("array<long>")
    is_small = col("size") < boundary
    # The inverted lists also include small sets close enough in size to match a large one.
    is_indexed = col("size") * similarity.denominator >= boundary * similarity.numerator
    join_keys = concat(
        when(is_small, subsets).otherwise(empty_array),
        when(is_indexed, col("prefix")).otherwise(empty_array),
    )
    postings = prefixes.select("id", "size", explode(join_keys).alias("key"))
    leaders = postings.groupBy("key").agg(
        F.min("id").alias("leader"), count("*").alias("sets")
    )
    return postings.join(
        store_narrow_table(leaders.filter("sets > 1").drop("sets")), "key"
    )


def _meets_jaccard_threshold(
    similarity: Fraction, left: pa.ListArray, right: pa.ListArray
) -> np.ndarray:
    overlap = intersection_sizes(left, right)
    union = (
        left.value_lengths().to_numpy()[:, None]
        - overlap
        + right.value_lengths().to_numpy()
    )
    return overlap * similarity.denominator >= union * similarity.numerator
