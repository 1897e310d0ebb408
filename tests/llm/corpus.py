"""Test data builders and pure Python reference implementations for the corpus operators.

All text in these tests is synthetic, including any credentials and personal data.
"""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "size",
    "row",
    "key",
    "count",
    "digest",
    "values",
    "draw",
    "score",
    "_salt",
]


def table(name, rows):
    """Build an Arrow table from tuples of leading column values, adding ``CONFLICTING_COLUMNS``."""
    fields = SCHEMAS[name]
    records = [
        dict(zip(fields, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "extra")
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema(fields | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_tables(folder, **tables):
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def random_text(seed, n_words, alphabet="abcdefghkmnoprstué"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def tokenize(text, pattern):
    return re.findall(pattern, (text or "").encode().lower().decode())


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def all_pairs_jaccard(rows, width, threshold_pct):
    """Return (id, n_shingles, n_links, component_id) for each (id, text) by comparing all pairs."""
    shingles = []
    for _, text in rows:
        words = tokenize(text, r"[^\x20\x09-\x0D]+")
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 100 * min(len(shingles[a]), len(shingles[b]))
        >= threshold_pct * max(len(shingles[a]), len(shingles[b]), 1)
        and 100 * (overlap := len(shingles[a] & shingles[b]))
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degrees = Counter(i for pair in pairs for i in pair)
    ids = [doc_id for doc_id, _ in rows]
    component_ids = components(ids, [(ids[a], ids[b]) for a, b in pairs])
    return [
        (doc_id, len(shingles[i]), degrees[i], component_ids[doc_id])
        for i, doc_id in enumerate(ids)
    ]
