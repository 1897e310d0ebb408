"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries
from orderloom.llm.repeated_text import remove_repeats
from orderloom.llm.suffix_arrays import (
    lcp_array,
    two_stage_suffix_array,
    word_suffix_array,
)
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    random_text,
    read_rows,
    write_tables,
)
from tests.support.compare import assert_rows


def reference_substring_dedup(texts, length):
    """Yield the size in bytes, removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield len(text), spans, bytes(compress(text, keep_mask))


def reference_repeated_spans(texts, length):
    """Yield the byte spans covered by repeated word n-grams in each text."""

    def iter_ngrams(text):
        matches = list(re.finditer(rb"\S+", text))
        words = tuple(match[0] for match in matches)
        for i in range(len(words) - length + 1):
            yield hash(words[i : i + length]), matches[i].start(), matches[
                i + length - 1
            ].end()

    texts = [(text or "").encode().lower() for text in texts]
    ngram_counts = Counter(
        ngram_hash for text in texts for ngram_hash, _, _ in iter_ngrams(text)
    )
    for text in texts:
        unique_mask = bytearray([1]) * len(text)
        for ngram_hash, start, end in iter_ngrams(text):
            if ngram_counts[ngram_hash] > 1:
                unique_mask[start:end] = bytes(end - start)
        yield [passage.span() for passage in re.finditer(b"\0+", unique_mask)]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40), st.integers(1, 3))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats):
    text = bytes(symbols) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = two_stage_suffix_array(data)
    sorted_suffixes = sorted(text[i:] for i in range(len(text)))
    assert [text[i:] for i in suffix_array] == sorted_suffixes
    expected_lcp = [
        len(commonprefix(pair)) for pair in pairwise([b"", *sorted_suffixes])
    ]
    assert lcp_array(data, suffix_array).tolist() == expected_lcp


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 256, 65_536]), max_size=40), st.integers(1, 3))
def test_lcp_array_of_word_ids_matches_brute_force(symbols, repeats):
    word_ids = symbols * repeats
    suffix_array = word_suffix_array(np.array([*word_ids, -1]))
    sorted_suffixes = sorted(word_ids[i:] for i in range(len(word_ids)))
    expected_lcp = [
        len(commonprefix(pair)) for pair in pairwise([[], *sorted_suffixes])
    ]
    assert (
        lcp_array(np.array(word_ids, np.int32), suffix_array).tolist() == expected_lcp
    )


def test_handles_edge_cases_and_high_frequency_passage(spark):
    passage = random_text(1, 30)
    base_text = random_text(2, 80)
    boundary_text = random_text(3, 40, "xyz")
    texts = [None, "", "short", "short", "a" * 40, "b" * 41, "ab" * 40_000, "é€" * 30]
    texts += [
        boundary_text[:39] + "!",
        boundary_text[:39] + "?",
        f"<{boundary_text[50:90]}>",
        f"[{boundary_text[50:90]}]",
    ]
    texts += [boundary_text[100:120], boundary_text[120:140], boundary_text[100:140]]
    texts += [
        random_text(4, 30_000) + passage,
        random_text(5, 20) * 2,
        base_text,
        base_text,
    ]
    texts += [apply_random_edits(base_text, seed, 4) for seed in range(5)]
    texts += [
        f"{random_text(seed, 9)} {passage} {random_text(seed + 0.5, 9)}"
        for seed in range(10, 40)
    ]
    rows = [*enumerate(texts), (99, random_text(6, 20)), (99, random_text(6, 20))]

    result = remove_repeats(
        make_df(spark, "documents", rows), length=40, crowd=8
    ).collect()
    expected = reference_substring_dedup([text for _, text in rows], 40)
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert sorted(actual) == [
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    ]


def test_high_frequency_passage_does_not_cause_join_explosion(spark, monkeypatch):
    passage = random_text(1, 100)
    texts = [
        f"{random_text(seed, 20)} {passage} {random_text(seed + 0.5, 20)}"
        for seed in range(2, 202)
    ]
    docs_df = make_df(spark, "documents", list(enumerate(texts)))
    original_join, joined_dfs = type(docs_df).join, []

    def record_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(type(docs_df), "join", record_join)
    result = sorted(remove_repeats(docs_df, length=400, crowd=16).collect())
    actual = [(r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in result]
    assert actual == list(reference_substring_dedup(texts, 400))
    assert max(df.count() for df in joined_dfs) < 10 * len(texts)


def test_passage_detection_does_not_affect_removal_on_edge_cases(spark):
    passage = random_text(1, 40)
    base_text = random_text(2, 120)
    boundary_words = random_text(3, 120).split()
    texts = [
        None,
        "",
        " \n" * 50,
        "short",
        "a " * 30,
        "b " * 31,
        "c d " * 20_000,
        "é€" * 300,
    ]
    texts += [" ".join([*boundary_words[:29], end]) for end in "!?"]
    texts += [
        " ".join(boundary_words[a:b])
        for a, b in [(30, 60), (60, 90), (30, 90), (90, 105)]
    ]
    texts += [" ".join(boundary_words[105:]), " ".join(boundary_words[90:])]
    texts += [
        f"{random_text(4, 33_000)} {passage}",
        f"{random_text(5, 35)} " * 2,
        base_text,
        base_text,
    ]
    texts += ["\t" + base_text.replace(" ", " \r\n").replace("a", "A")]
    texts += [apply_random_edits(base_text, seed, 2) for seed in range(5)]
    texts += [
        f"{random_text(seed, 9)} {passage} {random_text(seed + 0.5, 9)}"
        for seed in range(10, 40)
    ]
    rows = [*enumerate(texts), (99, random_text(6, 30)), (99, random_text(6, 30))]
    ids, texts = zip(*rows)

    result = remove_repeats(
        make_df(spark, "documents", rows), length=300, crowd=8, words=30
    )
    expected = zip(
        ids, reference_substring_dedup(texts, 300), reference_repeated_spans(texts, 30)
    )
    assert_rows(
        result, [(doc_id, *removal, passages) for doc_id, removal, passages in expected]
    )


def test_query_reports_passage_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    over_fifty_words = " ".join(f"a{i:02}" for i in range(51))
    fifty_words = " ".join(f"b{i:02}" for i in range(50))
    texts = [
        f"{pad} {passage} {pad}"
        for passage in (over_fifty_words, fifty_words)
        for pad in "xy"
    ]
    result = queries.repeated_text(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    assert_rows(
        result.select(
            "doc_id", "n_bytes", "n_removed", "n_passage_bytes", "n_passages"
        ),
        [
            (0, 207, 0, 203, 1),
            (1, 207, 0, 203, 1),
            (2, 203, 0, 0, 0),
            (3, 203, 0, 0, 0),
        ],
    )


def test_byte_and_word_windows_with_same_span_are_matched_independently(spark):
    rows = [
        (1, "one two three four"),
        (2, "one two three fouR"),
        (3, "One two three four"),
    ]
    result = remove_repeats(make_df(spark, "documents", rows), length=18, words=4)
    assert_rows(result.select("removed", "passages"), [([], [(0, 18)])] * 3)


def test_null_and_blank_texts_have_no_passages(spark):
    result = remove_repeats(
        make_df(spark, "documents", [(1, None), (2, ""), (3, " \n")]), words=2
    )
    assert_rows(result.select("doc_id", "passages"), [(1, []), (2, []), (3, [])])


def test_rejects_passage_length_of_one_word(spark):
    with pytest.raises(ValueError, match="two words"):
        remove_repeats(make_df(spark, "documents", []), words=1)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = reference_substring_dedup([doc["text"] for doc in docs], 400)
    repeated_spans = reference_repeated_spans([doc["text"] for doc in docs], 51)
    assert_rows(
        queries.repeated_text(spark, sample_dir),
        [
            (
                doc["doc_id"],
                size,
                size - len(deduped),
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
            + (sum(end - start for start, end in passages), len(passages))
            for doc, (size, spans, deduped), passages in zip(
                docs, expected, repeated_spans
            )
        ],
    )


def test_empty_input(spark):
    assert remove_repeats(make_df(spark, "documents", [])).collect() == []
