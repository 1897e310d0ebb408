"""Tests for corpus queries with a SQL equivalent, against DuckDB. Edge-case texts are synthetic."""

import duckdb
import pytest

from orderloom.llm import queries
from orderloom.queries.expected import expected_sql
from tests.llm.corpus import apply_random_edits, random_text, write_tables
from tests.support.compare import assert_rows


@pytest.fixture
def odd_dir(tmp_path):
    text, benchmark_text = random_text(1, 300), random_text(2, 14)
    revisions = [text := apply_random_edits(text, seed, 4) for seed in range(4)]
    texts = [
        None,
        "",
        " \t\v",
        "Two Words",
        "two\nwords",
        "ÉTÉ",
        "été",
        "ha " * 5000,
        "ha ha ha",
    ]
    texts += [
        *revisions,
        f"{text}, {benchmark_text}; {benchmark_text}",
        " ".join(benchmark_text.split()[:9]),
    ]
    documents = [*enumerate(texts), (3, "Two Words"), (None, benchmark_text)]
    benchmark = [
        (9, benchmark_text),
        (9, benchmark_text),
        (10, benchmark_text),
        (2, "two, words"),
        (3, "ha " * 12),
        (4, None),
    ]
    return write_tables(tmp_path, documents=documents, benchmark=benchmark)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(expected_sql(query))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
