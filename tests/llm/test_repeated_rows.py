"""Tests on synthetic tables in which most rows have exact duplicates, including their IDs."""

import random
from collections import Counter

import numpy as np

from orderloom.llm.embedding_dedup import near_duplicate_vectors
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.repeated_text import remove_repeats
from tests.llm.corpus import all_pairs_jaccard, apply_random_edits, make_df, random_text
from tests.support.compare import assert_rows


def make_duplicate_rows(values):
    rng = random.Random(0)
    return [row for row in enumerate(values) for _ in range(rng.randint(1, 3))]


def make_near_duplicates():
    texts = [
        random_text(seed, n_words) for seed, n_words in enumerate([2, 12, 40, 90, 200])
    ]
    return [
        apply_random_edits(text, n_edits, n_edits)
        for text in texts
        for n_edits in (0, 0, 1, 2, 3, 6)
    ]


def test_each_duplicate_document_counts_as_one_link(spark):
    rows = make_duplicate_rows(make_near_duplicates())
    joined_df = jaccard_join(make_df(spark, "documents", rows), width=3, threshold=0.8)
    result = joined_df.select("doc_id", "n_shingles", "n_links", "component_id")
    assert_rows(result, all_pairs_jaccard(rows, 3, 80))


def test_each_duplicate_vector_counts_as_one_link(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6, 32)).repeat(4, axis=0) + 0.01 * rng.normal(
        size=(24, 32)
    )
    rows = make_duplicate_rows(vectors.tolist())
    cluster_sizes = Counter(vec_id // 4 for vec_id, _ in rows)
    result = near_duplicate_vectors(make_df(spark, "embeddings", rows))
    expected = [
        (vec_id, cluster_sizes[vec_id // 4] - 1, vec_id // 4 * 4) for vec_id, _ in rows
    ]
    assert_rows(result.select("vec_id", "n_links", "component_id"), expected)


def test_duplicate_rows_do_not_remove_unique_text(spark):
    def get_windows(text):
        data = text.encode()
        return [data[start : start + 40] for start in range(len(data) - 39)]

    def deduplicate(text):
        starts = [
            start
            for start, window in enumerate(get_windows(text))
            if window_counts[window] > 1
        ]
        removed_offsets = {start + offset for start in starts for offset in range(40)}
        return bytes(
            byte for i, byte in enumerate(text.encode()) if i not in removed_offsets
        )

    rows = make_duplicate_rows(make_near_duplicates())
    window_counts = Counter(window for _, text in rows for window in get_windows(text))
    result = remove_repeats(make_df(spark, "documents", rows), length=40)
    assert_rows(
        result.select("doc_id", "kept"),
        [(doc_id, deduplicate(text)) for doc_id, text in rows],
    )
