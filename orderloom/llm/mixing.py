"""Mixing sources to target weights, with a cap on how often any document is repeated.

The plan has one row per source, which is enough to compute each document's repeat count. Texts are
therefore never sorted, and source sizes may be arbitrarily skewed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from orderloom.llm.steps import hash_uniform, store, limit_arrow_batch_size
from orderloom.llm.words import WHITE_SPACE, split_words
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import scan_by_key, sum_before


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves source ordering, with nulls last."""
    return coalesce(concat(lit("="), source), lit("null")).alias("key")


def measure(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Materialise each row's ``id``, ``source`` and word count ``size`` (0 if it has no text)."""
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return split_words(texts, WHITE_SPACE).value_lengths()

    sizes = docs.select(id_column, source_column, count_words(text_column))
    return store(sizes.toDF("id", "source", "size"))


def cycling_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin in code point order, nulls last."""
    sources = sizes.select("source", _source_key(col("source"))).distinct()
    indexed = scan_by_key(sources, [], ["key"], place=sum_before(lit(1)))
    weight = get(lit(list(map(float, cycle))), (col("place") % len(cycle)).cast("int"))
    return indexed.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class MixPlan:
    """A per-source sampling plan.

    ``sources`` holds ``source_size``, ``target``, the number of full ``epochs``, and ``last_draw``,
    the hash cutoff up to which documents are sampled once more to fill the remainder.
    """

    sources: DataFrame
    seed: int

    def assign(
        self, rows: DataFrame, id_column: str = "doc_id", source_column: str = "source"
    ) -> DataFrame:
        """Return each row as a ``row`` struct, with ``source_size``, ``target`` and ``repeats``.

        Rows whose source is not in the plan get zero repeats.
        """
        keyed = rows.select(
            struct("*").alias("row"),
            _source_key(col(source_column)),
            hash_uniform(col(id_column), self.seed).alias("draw"),
        )
        with_plan = lookup_join(keyed, self.sources, ["key"], "left", col("draw"))
        extra_repeat = when(col("draw") <= col("last_draw"), 1).otherwise(0)
        repeats = zeroifnull("epochs") + extra_repeat
        return with_plan.select(
            "row", "source_size", "target", repeats.alias("repeats")
        )

    def apply(
        self, docs: DataFrame, id_column: str = "doc_id", source_column: str = "source"
    ) -> DataFrame:
        """Return the mixed corpus, with one row per repeat, numbered from 1 in ``epoch``.

        An existing ``epoch`` column is overwritten; all other columns are preserved.
        """
        sampled = self.assign(docs, id_column, source_column).filter("repeats > 0")
        copies = sampled.select(
            "row", explode(sequence(lit(1), "repeats")).alias("epoch")
        )
        row_with_epoch = col("row").withField("epoch", col("epoch"))
        return copies.select(row_with_epoch.alias("row")).select("row.*")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``share`` times the total size from ``measure`` across sources by ``weights``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed
    to the other sources by weight. If all are capped, the mix is smaller than requested. Null is
    treated as a regular source. Sources with no positive weight or no words are excluded.

    Every document is repeated once per full epoch of its source. The remainder is sampled in a
    seeded order, which meets the target to within half a document. The order depends only on the
    ids, so reruns are deterministic and rows with the same id get the same repeat count.
    """
    key = _source_key(col("source"))
    keyed = sizes.select(key, "size", hash_uniform(col("id"), seed).alias("draw"))
    source_weights = weights.groupBy(key).agg(F.max("weight").alias("weight"))
    sources = store(
        keyed.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = (
        sources.withColumn("target", _water_fill(sources, share, max_epochs))
        .withColumn("epochs", epochs)
        .withColumn("rest", col("target") - col("epochs") * col("source_size"))
    )

    prefix_sums = scan_by_key(keyed, ["key"], ["draw"], before=sum_before(col("size")))
    cutoffs = (
        lookup_join(
            prefix_sums, targets.select("key", "rest"), ["key"], "inner", col("draw")
        )
        .filter(col("before") + col("size") / 2 < col("rest"))
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return MixPlan(store(targets.drop("rest").join(cutoffs, "key", "left")), seed)


def _water_fill(sources: DataFrame, share: float, max_epochs: int) -> Column:
    """Compute each source's target as its weight times a common level, clamped to its limit.

    The level is the remaining budget per unit of unclamped weight. It rises as more sources are
    clamped, and iteration stops when no further source reaches its limit.
    """
    weight = col("weight")
    limit = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_clamped = weight * level >= limit
        remaining_budget, unclamped_weight = sources.agg(
            F.sum("source_size") * share - zeroifnull(F.sum(when(is_clamped, limit))),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if not unclamped_weight or remaining_budget / unclamped_weight <= level:
            return least(weight * level, limit)
        level = remaining_budget / unclamped_weight
