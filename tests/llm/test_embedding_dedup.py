"""Tests for embedding deduplication against exact pairwise cosine similarity."""

import numpy as np

from orderloom.llm import queries
from orderloom.llm.binary_codes import fit_quantiser, learn_rotation, normalise_rows
from orderloom.llm.embedding_dedup import near_duplicate_vectors
from tests.llm.corpus import components, make_df, write_tables


def make_similar_vectors(unit_vecs, cosine, rng):
    noise = rng.normal(size=unit_vecs.shape)
    noise = normalise_rows(
        noise - unit_vecs * np.sum(noise * unit_vecs, axis=1, keepdims=True)
    )
    return cosine * unit_vecs + np.sqrt(1 - cosine**2) * noise


def test_recall_precision_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(400, 64)))
    cluster = make_similar_vectors(np.repeat(base[:1], 200, axis=0), 0.995, rng)
    positives = make_similar_vectors(base[100:300], 0.951, rng)
    negatives = make_similar_vectors(base[300:], 0.949, rng)
    matrix = np.vstack(
        [base, 7 * positives, negatives, cluster, base[[1] * 30]]
    ).astype(np.float32)
    invalid = [
        None,
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
    ]
    invalid += [[np.inf, 1.0], [np.inf, 1.0], matrix[2, :63].tolist()]
    rows = [
        *enumerate(matrix.tolist()),
        *enumerate(invalid, 2000),
        (3000, [1.0]),
        (3001, [2.0]),
    ]

    vectors = make_df(spark, "embeddings", rows)
    result = {
        row.vec_id: row
        for row in near_duplicate_vectors(vectors, block_items=64).collect()
    }

    adjacency = normalise_rows(matrix) @ normalise_rows(matrix).T >= 0.95
    expected_links = adjacency.sum(axis=1) - 1
    actual_links = np.array([result[i].n_links for i in range(len(matrix))])
    assert (actual_links <= expected_links).all()
    assert actual_links[100:300].sum() >= 0.95 * expected_links[100:300].sum()
    assert actual_links.sum() >= 0.999 * expected_links.sum()

    component_ids = components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    for i in np.flatnonzero(actual_links == expected_links):
        assert (result[i].component_id, result[i].kept) == (
            component_ids[i],
            component_ids[i] == i,
        )
    for vec_id in range(2000, 2000 + len(invalid)):
        assert tuple(result[vec_id]) == (vec_id, 0, vec_id, True)
    assert tuple(result[3001]) == (3001, 1, 3000, False)


def test_empty_input(spark, tmp_path):
    result = queries.similar_embeddings(spark, write_tables(tmp_path))
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert result.collect() == []


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).sum() > 1.3 * np.abs(points).sum()


def test_uncentred_vectors_have_balanced_bits_and_high_recall_in_large_index():
    rng = np.random.default_rng(0)
    base = normalise_rows(rng.normal(size=(2000, 96)) + 1)
    quantiser = fit_quantiser(
        base[:1000], rows=10**7, threshold=0.95, recall=0.99, seed=0
    )
    codes, similar_codes = map(
        quantiser.codes, (base[1000:], make_similar_vectors(base[1000:], 0.95, rng))
    )
    assert np.abs(codes.mean(axis=0) - 0.5).mean() < 0.05
    assert (quantiser.keys(codes) == quantiser.keys(similar_codes)).any(
        axis=1
    ).mean() > 0.97
    assert (quantiser.keys(codes) == quantiser.keys(codes[::-1])).any(
        axis=1
    ).mean() < 0.02
