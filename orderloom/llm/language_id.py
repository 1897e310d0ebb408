"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector over its hashed byte n-grams. Spherical k-means fits
several centroids per language to cover different scripts, registers and text lengths. A text is
assigned the language of the centroid with the highest cosine similarity, and the prediction is
rejected if it scores lower than almost all of that centroid's training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    lit,
    row_number,
    when,
)

from orderloom.llm.steps import hash_uniform, map_batches, limit_arrow_batch_size

UNDETERMINED = "und"
NUM_FEATURES = 2**15
# At four bytes per feature, this caps the model sent to each task at 128 MB.
MAX_CENTROIDS = 1024

# Bit masks that extract 2-, 3- and 4-byte n-grams from a uint32, and a hash multiplier for each.
_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35]], np.uint32)
_HASH_SHIFT = np.uint32(33 - NUM_FEATURES.bit_length())
_BLANK_NON_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_CHUNK_BYTES = 1 << 18
_ITERATIONS = 6
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Columns of ``centroids`` align with ``languages`` and ``least_scores``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    least_scores: tuple[float, ...]


def _ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashed n-gram counts for each text. Texts without letters yield all zeros."""
    normalised = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None
    )
    for text in normalised.cast(pa.large_binary()).to_pylist():
        counts = np.zeros(NUM_FEATURES, np.int32)
        if text:
            data = (
                b" "
                + text.translate(_BLANK_NON_LETTERS).replace(b"  ", b" ").strip()
                + b"   "
            )
            ngrams = np.ndarray(len(data) - 3, "<u4", data, strides=1)
            for start in range(0, len(ngrams), _CHUNK_BYTES):
                hashes = (
                    ngrams[start : start + _CHUNK_BYTES].copy() & _MASKS
                ) * _MULTIPLIERS
                np.add.at(counts, hashes.ravel() >> _HASH_SHIFT, np.int32(1))
        yield counts


def _tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and L2-normalised TF-IDF weights of each text."""
    for counts in _ngram_counts(texts):
        features = np.flatnonzero(counts > 0)
        weights = (1 + np.log(counts[features], dtype=np.float32)) * idf[features]
        yield features, weights / np.sqrt(weights @ weights)


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows that have a language label and at least one letter.

    Document frequencies use all such rows. Each language's centroids are fitted on at most
    ``sample_per_language`` rows, sampled by id hash. If no rows qualify, the model is empty.
    Rejection thresholds are zero until calibrated.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    rows = labelled.select(
        hash_uniform(col(id_column), seed), language_column, text_column
    )
    rows = rows.toDF("draw", "language", "text").filter(col("language").isNotNull())
    max_languages = MAX_CENTROIDS // centroids_per_language
    doc_counts = rows.groupBy("language").count().limit(max_languages + 1).toArrow()
    if len(doc_counts) > max_languages:
        raise ValueError(f"A model holds {max_languages} languages at most")

    rows = rows.filter(col("text").rlike(r"\p{L}"))
    idf = _compute_idf(rows.select("text"))

    def vectorise(batch: pa.RecordBatch) -> Iterator[dict]:
        features, weights = zip(*_tfidf_vectors(batch["text"], idf))
        yield {
            "language": batch["language"],
            "draw": batch["draw"],
            "features": pa.array(features, pa.list_(pa.int64())).cast(
                pa.list_(pa.int16())
            ),
            "weights": pa.array(weights, pa.list_(pa.float32())),
        }

    joined = rows.join(
        broadcast(labelled.sparkSession.createDataFrame(doc_counts)), "language"
    )
    sampled = joined.filter(col("draw") * col("count") < sample_per_language)
    schema = (
        "language string, draw double, features array<smallint>, weights array<float>"
    )
    sample_rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    clusters = (
        map_batches(sampled, vectorise, schema)
        .withColumn("place", sample_rank)
        .filter(col("place") <= sample_per_language)
        .groupBy("language")
        .applyInArrow(
            lambda sample: _fit_centroids(sample, centroids_per_language),
            "language string, number bigint, centroid array<float>",
        )
        .toArrow()
        .sort_by([("language", "ascending"), ("number", "ascending")])
    )
    centroids = (
        clusters["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FEATURES)
    )
    languages = tuple(clusters["language"].to_pylist())
    return LanguageModel(
        idf, np.ascontiguousarray(centroids.T), languages, (0.0,) * len(languages)
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(NUM_FEATURES, np.int32)
        num_docs = 0
        for batch in batches:
            num_docs += len(batch)
            for counts in _ngram_counts(batch["text"]):
                doc_freqs += counts > 0
        # Carry the document count as an extra feature that occurs in every document.
        doc_freqs = np.append(doc_freqs, num_docs)
        features = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": features, "holders": doc_freqs[features]})

    partial_counts = texts.mapInArrow(count_doc_freqs, "feature bigint, holders bigint")
    features, counts = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(sample: pa.Table, k: int) -> pa.Table:
    """Run spherical k-means on one language's sample, dropping empty clusters."""
    sample = sample.sort_by("place")
    indices = sample["features"].combine_chunks()
    values = sample["weights"].combine_chunks()
    features = indices.flatten().to_numpy().astype(np.intp)
    weights = values.flatten().to_numpy()
    rows = indices.value_parent_indices().to_numpy()

    labels = np.arange(len(sample)) % k
    for _ in range(_ITERATIONS):
        sums = np.bincount(
            labels[rows] * NUM_FEATURES + features, weights, k * NUM_FEATURES
        )
        sums = sums.reshape(k, NUM_FEATURES).astype(np.float32)
        centroids = [total / np.linalg.norm(total) for total in sums if total.any()]
        cosines = [
            np.bincount(rows, c[features] * weights, len(sample)) for c in centroids
        ]
        labels, previous_labels = np.argmax(cosines, axis=0), labels
        if np.array_equal(labels, previous_labels):
            break
    return pa.table(
        {
            "language": sample["language"][: len(centroids)],
            "number": np.arange(len(centroids)),
            "centroid": pa.array(centroids, pa.list_(pa.float32())),
        }
    )


def _lookup_by_centroid(values: tuple, element_type: str) -> Column:
    return get(array(*map(lit, values)).cast(f"array<{element_type}>"), "centroid")


def predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the nearest ``centroid``, its language ``lang_pred`` and the cosine similarity ``score``.

    The full text is scored, and existing columns with these names are overwritten. Ties go to the
    first language in code point order. If the text is null or has no letters, or the model is
    empty, the centroid is null, the language is ``und`` and the score is 0.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("struct<centroid: int, score: double>")
    def find_nearest_centroid(texts: pa.Array) -> pa.Array:
        centroids, scores = [], []
        for features, weights in _tfidf_vectors(texts, model.idf):
            cosines = weights @ model.centroids.take(features, axis=0)
            centroids.append(
                int(cosines.argmax()) if len(features) and len(cosines) else None
            )
            scores.append(min(float(cosines.max(initial=0)), 1.0))
        fields = pa.array(centroids, pa.int32()), pa.array(scores, pa.float64())
        return pa.StructArray.from_arrays(fields, ["centroid", "score"])

    nearest = find_nearest_centroid(text_column)
    language = coalesce(
        _lookup_by_centroid(model.languages, "string"), lit(UNDETERMINED)
    )
    scored = docs.withColumns({"centroid": nearest.centroid, "score": nearest.score})
    return scored.withColumn("lang_pred", language)


def calibrate_thresholds(
    model: LanguageModel,
    scored: DataFrame,
    quantile: float = 0.005,
    language_column: str = "lang",
) -> LanguageModel:
    """Set each centroid's threshold to the score ``quantile`` of its correct predictions.

    At most that fraction of them falls below the threshold. ``scored`` is the output of
    ``predict_language`` on labelled rows, and is used in full without sampling.
    """
    score_bin = floor(col("score") * _SCORE_STEPS).alias("step")
    is_correct = (col("lang_pred") == col(language_column)) & col(
        "centroid"
    ).isNotNull()
    histogram = scored.filter(is_correct).groupBy("centroid", score_bin).count()
    by_centroid = Window.partitionBy("centroid")
    cdf = F.sum("count").over(by_centroid.orderBy("step")) / F.sum("count").over(
        by_centroid
    )
    accepted_bins = histogram.withColumn("reached", cdf).filter(
        col("reached") > quantile
    )
    min_bins = dict(accepted_bins.groupBy("centroid").min("step").collect())
    thresholds = tuple(
        min_bins.get(i, 0) / _SCORE_STEPS for i in range(len(model.languages))
    )
    return replace(model, least_scores=thresholds)


def reject_low_confidence(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_accepted``: ``lang_pred``, or ``und`` if below the centroid's score threshold."""
    is_confident = col("score") >= _lookup_by_centroid(model.least_scores, "double")
    accepted = when(is_confident, col("lang_pred")).otherwise(UNDETERMINED)
    return scored.withColumn("lang_accepted", accepted)
