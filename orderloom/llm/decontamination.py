"""Detect benchmark contamination in a training corpus using suffix arrays.

Each batch of documents is a shard. A task builds the shard's word-level suffix array and
binary-searches every suffix of the benchmark in it, so no text is shuffled. Words are compared by
their id in the benchmark's vocabulary, which makes matches exact. The benchmark is sent to the
tasks in blocks of bounded size, with one pass over the corpus per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from orderloom.llm.steps import map_batches, store, store_narrow_table
from orderloom.llm.suffix_arrays import maximal_matches, word_suffix_array
from orderloom.llm.words import ASCII_PUNCTUATION, split_words
from orderloom.operators.joins import anti_join
from orderloom.operators.ordered import scan_by_key, sum_before

_UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class _Block:
    """Benchmark items encoded as one sequence of word ids, with a separator after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    pattern: np.ndarray
    item_starts: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Block":
        words = split_words(items["text"].combine_chunks(), ASCII_PUNCTUATION)
        vocabulary = pc.unique(words.values)
        pattern, starts = _encode_words(words, vocabulary, separator=len(vocabulary))
        min_lengths = np.repeat(
            np.minimum(np.diff(starts) - 1, window), np.diff(starts)
        )
        min_lengths[starts[1:] - 1] = 0
        return cls(
            items["item_id"].combine_chunks(), vocabulary, pattern, starts, min_lengths
        )

    def search(self, shard: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(shard["text"], ASCII_PUNCTUATION)
        word_ids, doc_starts = _encode_words(
            words, self.vocabulary, separator=_UNKNOWN_WORD_ID
        )
        match_batches = maximal_matches(
            word_ids, word_suffix_array(word_ids), self.pattern, self.needed
        )
        matches = np.hstack([np.zeros((3, 0), np.int64), *match_batches])
        shard_positions, block_positions, lengths = matches[:, np.argsort(matches[0])]

        doc_indices = np.searchsorted(doc_starts, shard_positions, "right") - 1
        item_indices = np.searchsorted(self.item_starts, block_positions, "right") - 1
        fields = {
            "start": shard_positions - doc_starts[doc_indices],
            "words": lengths,
            "item_id": self.item_ids.take(item_indices),
            "item_start": block_positions - self.item_starts[item_indices],
        }
        offsets = np.searchsorted(shard_positions, doc_starts).astype(np.int32)
        yield {
            "id": shard["id"],
            "n_words": np.diff(doc_starts) - 1,
            "matches": pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            ),
        }


def _encode_words(
    words: pa.LargeListArray, vocabulary: pa.Array, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with ``separator`` after each text, and the text boundary offsets."""
    word_ids = (
        pc.index_in(words.values, vocabulary)
        .fill_null(_UNKNOWN_WORD_ID)
        .to_numpy()
        .astype(np.int64)
    )
    offsets = words.offsets.to_numpy()
    return np.insert(word_ids, offsets[1:], separator), offsets + np.arange(
        len(offsets)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_bytes`` by at most one item."""
    size = zeroifnull(octet_length("text")) + 16
    items = benchmark.select("item_id", "text", size.alias("size"))
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = store(
        scan_by_key(items.distinct(), [], ["item_id", "text"], at=sum_before(size))
    )
    starts = range(0, total_bytes, block_bytes)
    return [
        with_offsets.filter(col("at").between(start, start + block_bytes - 1))
        for start in starts
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 * 1024**2,
) -> DataFrame:
    """Return each id's ``n_words`` and maximal exact ``matches`` with a benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, compared ignoring ASCII case.
    A match has at least ``window`` words, or covers an entire shorter item. Its fields are
    ``start`` in the document, length in ``words``, ``item_id`` and ``item_start``. Positions are
    zero-based word offsets, and matches are sorted by these fields in that order.

    Null and empty texts have no words and match nothing, on either side. Duplicate rows and items
    count once, and rows with a null id are treated as one document. Other columns are ignored.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    id_type = dict(texts.dtypes)["id"]
    item_type = dict(benchmark.dtypes)["item_id"]
    match_type = f"struct<start: bigint, words: bigint, item_id: {item_type}, item_start: bigint>"
    schema = f"id {id_type}, n_words bigint, matches array<{match_type}>"
    # Materialise each pass so that only one block is held in memory at a time.
    block_results = [
        store(map_batches(texts, _Block.of(items.toArrow(), window).search, schema))
        for items in _split_benchmark(benchmark, block_bytes)
    ]
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    return (
        reduce(DataFrame.union, block_results)
        .groupBy(col("id").alias(id_column))
        .agg(F.max("n_words").alias("n_words"), matches.alias("matches"))
    )


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one of ``matches``, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reached"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.reached, match.start + match.words)
        return make_state(acc.covered + end - greatest(acc.reached, match.start), end)

    zero = lit(0).cast("long")
    return aggregate(matches, make_state(zero, zero), merge_match).covered


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows for which ``find_contamination`` reports a match, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window, id_column, text_column)
    contaminated_ids = contamination.filter(F.size("matches") > 0).select(
        col(id_column).alias("id")
    )
    rows = docs.select(col(id_column).alias("id"), struct("*").alias("row"))
    return anti_join(rows, store_narrow_table(contaminated_ids)).select("row.*")
