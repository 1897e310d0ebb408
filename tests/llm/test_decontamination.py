"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import hashlib
from collections import defaultdict

from orderloom.llm import queries
from orderloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import make_df, random_text, read_rows, tokenize, write_tables
from tests.support.compare import assert_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_WORDS = random_text(1, 30).split()
BENCHMARK = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:20])),
    (2, "Short item"),
    (2, "Short item"),
]
BENCHMARK += [(3, None), (4, "?!"), (5, "ha " * 12), (6, "ÉTÉ")]
DOCUMENTS = list(
    enumerate(
        [
            None,
            "",
            " ".join(BENCHMARK_WORDS[:9]),
            " ".join(BENCHMARK_WORDS[9:18]),
            "Intro: " + ", ".join(BENCHMARK_WORDS[2:14]) + " end",
            "a SHORT-item, and a short\nitem; shorter item",
            "ha " * 500,
            "été",
            f"{random_text(2, 60_000)} {' '.join(BENCHMARK_WORDS)}",
        ]
    )
)


def reference_ngram_overlap(documents, benchmark):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(str(item_id))
    widths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in documents:
        words = tokenize(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        yield doc_id, len(words), len(hit_positions), len(item_ids), digest, bool(
            hit_positions
        )


def test_query_matches_reference_on_sample_and_edge_cases(spark, sample_dir, tmp_path):
    documents = [
        (100 + r["doc_id"], r["text"]) for r in read_rows(sample_dir, "documents")
    ]
    benchmark = [
        (100 + r["item_id"], r["text"]) for r in read_rows(sample_dir, "benchmark")
    ]
    documents = documents + DOCUMENTS
    benchmark = benchmark + BENCHMARK
    folder = write_tables(tmp_path, documents=documents, benchmark=benchmark)
    result = queries.benchmark_contamination(spark, folder).drop("longest_match")
    assert_rows(result, reference_ngram_overlap(documents, benchmark))


def test_finds_longest_matches_and_offsets_across_benchmark_blocks(spark):
    docs = make_df(spark, "documents", DOCUMENTS * 2)
    benchmark = make_df(spark, "benchmark", BENCHMARK)
    result = find_contamination(docs, benchmark, block_bytes=250).collect()
    matches = {row.doc_id: list(map(tuple, row.matches)) for row in result}
    assert len(result) == len(DOCUMENTS)
    assert matches[4] == [(1, 12, 10, 2)]
    assert matches[5] == [(1, 2, 2, 0), (5, 2, 2, 0)]
    assert matches[8] == [(60_000, 30, 10, 0), (60_005, 15, 9, 0)]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = make_df(spark, "documents", [*DOCUMENTS, (None, "short item")])
    clean_docs = drop_contaminated(docs, make_df(spark, "benchmark", BENCHMARK))
    assert clean_docs.columns == docs.columns
    assert_rows(clean_docs, docs.filter("doc_id IN (0, 1, 2, 3, 7)").collect())


def test_empty_benchmark_matches_nothing(spark):
    docs = make_df(spark, "documents", [(1, "two words"), (2, None)])
    assert_rows(
        find_contamination(docs, make_df(spark, "benchmark", [])),
        [(1, 2, []), (2, 0, [])],
    )
