"""Tests for source mixing against a reference water-filling algorithm using exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from orderloom.llm import queries
from orderloom.llm.mixing import measure, plan_mix
from tests.llm.corpus import make_df, random_text, tokenize, write_tables
from tests.support.compare import assert_rows


def water_fill(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, dict(weights)
    while uncapped:
        level = Fraction(budget - sum(targets.values()), sum(uncapped.values()))
        over_cap = [
            source
            for source in uncapped
            if uncapped[source] * level > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * level for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            del uncapped[source]
    return targets


def test_query_caps_sources_iteratively_and_approximates_targets(spark, tmp_path):
    counts = {
        "": 3,
        "B": 40,
        "a": 300,
        "null": 1,
        "\uffee": 28,
        "\U0001f600": 60,
        None: 14,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, random_text(i, i % 23), None, source) for i, source in enumerate(sources)
    ]
    rows += [
        (900, None, None, "b"),
        (901, " \x0b", None, "b"),
        (902, "a\u00a0b\x0cc", None, "a"),
    ]
    result = queries.source_mix(spark, write_tables(tmp_path, documents=rows)).collect()

    source_by_id = {doc_id: source for doc_id, _, _, source in rows}
    word_counts = {
        doc_id: len(tokenize(text, r"[^\x20\x09-\x0D]+")) for doc_id, text, _, _ in rows
    }
    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[source_by_id[row.doc_id]] += word_counts[row.doc_id]
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(sizes, zip(sorted_sources, cycle([1, 2, 3])), sizes.total(), 3)

    assert {row.doc_id: row.size for row in result} == word_counts
    assert sum(target == 3 * sizes[source] for source, target in targets.items()) >= 4
    for row in result:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in [repeats * row.size for repeats in range(4)]
        assert abs(sampled_sizes[source] - targets[source]) <= 11


def test_mix_is_independent_of_partitioning(spark):
    rows = [(i, "word " * 10, None, "large") for i in range(90)]
    rows += [(100, "word " * 25, None, "small")] * 2 + [
        (101, "word " * 50_000, None, "unwanted")
    ]
    docs_df = make_df(spark, "documents", rows)
    weights_df = spark.createDataFrame(
        [("large", 1.0), ("small", 1.0)], ["source", "weight"]
    )
    mix = plan_mix(measure(docs_df), weights_df, share=0.01, max_epochs=2, seed=7)

    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    sampled_rows = mixed_df.collect()
    epoch_counts = Counter((row.source, row.epoch) for row in sampled_rows)
    assert epoch_counts == {("large", 1): 41, ("small", 1): 2, ("small", 2): 2}
    repartitioned_mix = plan_mix(
        measure(docs_df.repartition(3)), weights_df, share=0.01, max_epochs=2, seed=7
    )
    assert_rows(repartitioned_mix.apply(docs_df), sampled_rows)
