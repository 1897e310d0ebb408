"""Tests for the Jaccard join and its helpers against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest

from orderloom.llm import queries
from orderloom.llm.jaccard_join import SizeClass, choose_size_boundary, jaccard_join
from orderloom.llm.linking import connected_components
from orderloom.llm.overlaps import intersection_sizes
from tests.llm.corpus import (
    all_pairs_jaccard,
    components,
    apply_random_edits,
    make_df,
    random_text,
    read_rows,
)
from tests.support.compare import assert_rows


def make_edge_case_rows():
    long_text = random_text(1, 30_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        long_text,
    ]
    texts += [
        apply_random_edits(long_text, 1, 50),
        "ha " * 200,
        "ha ha ha",
        "ha ha ha ho",
        "a b c d",
        "a b c d e f",
    ]
    for n_words in (6, 12, 18, 24, 40):
        base = random_text(n_words, n_words + 8).split()
        texts += [
            apply_random_edits(" ".join(base[: n_words + seed]), seed, seed % 3)
            for seed in range(9)
        ]
    return [*enumerate(texts), (99, random_text(2, 9)), (99, random_text(2, 9))]


@pytest.mark.parametrize(("percent", "boundary"), [(50, 20), (80, 4096)])
def test_tiled_join_handles_edge_cases_across_size_boundary(spark, percent, boundary):
    rows = make_edge_case_rows()
    docs = make_df(spark, "documents", [*rows, (None, "one")])
    result = jaccard_join(docs, 3, percent / 100, boundary=boundary, block_items=3)
    assert_rows(result, [*all_pairs_jaccard(rows, 3, percent), (None, 1, 0, None)])


def test_query_matches_reference_on_sample(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    result = queries.similar_documents(spark, sample_dir)
    actual = result.select("doc_id", "n_shingles", "n_links", "component_id")
    assert_rows(actual, all_pairs_jaccard(rows, 3, 90))


def test_size_boundary_increases_with_posting_list_length():
    def get_boundary(list_length):
        prefixes = {10: 2, 100: 11, 1000: 101}
        classes = [
            SizeClass(s, p * (p + 1) / 2, p, p * list_length)
            for s, p in prefixes.items()
        ]
        return choose_size_boundary(classes, Fraction(9, 10))

    assert [get_boundary(length) for length in (2, 1000, 10_000)] == [10, 100, 1000]


def test_intersection_sizes_for_short_and_long_lists():
    rng = random.Random(0)
    sets = [set(rng.sample(range(7000), rng.choice([0, 50, 6000]))) for _ in range(45)]
    left, right = (
        pa.array(map(list, side), pa.list_(pa.int64())) for side in (sets[:9], sets[9:])
    )
    assert intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[9:]] for a in sets[:9]
    ]


def test_connected_components_on_shuffled_path_and_star_centred_on_max_id(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [*pairwise(path), *((200, leaf) for leaf in range(100, 130)), (300, 300)]
    component_ids = components({node for edge in edges for node in edge}, edges)
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows(result, [pair for pair in component_ids.items() if pair[0] != pair[1]])
