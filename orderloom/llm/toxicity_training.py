"""Learn a toxicity lexicon's terms and weights from labelled documents.

Words that are far more frequent in toxic documents than in clean ones become candidates. Logistic
regression then fits their weights jointly, which discounts words that merely co-occur with abuse.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    first,
    greatest,
    length,
    lit,
    log,
    lower,
    median,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.folding import TextNormaliser
from orderloom.llm.steps import (
    hash_uniform,
    map_batches,
    store,
    store_narrow_table,
    limit_arrow_batch_size,
)
from orderloom.llm.toxicity import SEED_LEXICON, Lexicon, LexiconMatcher
from orderloom.operators.joins import broadcast_if_small, lookup_join

_MAX_WORD_LENGTH = 64
_MIN_DOCUMENTS = 2
# Minimum ratio of a candidate's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 12
# Standard deviation of the prior around a term's initial weight when its evidence is strong.
_WEIGHT_PRIOR_SCALE = 400.0
_STRONG_EVIDENCE_LLR = 25.0
_BIAS_PRIOR_SCALE = 2.0
_ITERATIONS = 400
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 9


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = SEED_LEXICON,
    sample_per_class: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    seed: int = 0,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``labels`` (1 for toxic, 0 for clean).

    Documents are deduplicated by text, so exact duplicates do not affect the result. Words are
    counted over all labelled texts, and every discriminative word is a candidate for the lexicon.
    Weights are fitted on at most ``sample_per_class`` texts per label, sampled by digest. Null
    labels and labels with no matching document are ignored, and a text with conflicting labels is
    treated as toxic. Returns ``base_lexicon`` unless both classes are present.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = (
        labels.filter(col(label_column).isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg((F.max(label_column) == 1).alias("toxic"))
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    labelled = store(
        texts.join(broadcast_if_small(doc_labels), "id")
        .groupBy(sha2("text", 256).alias("digest"))
        .agg(first("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return base_lexicon

    class_size = when(col("toxic"), class_sizes[True]).otherwise(class_sizes[False])
    sample_key = hash_uniform(col("digest"), seed) * class_size
    train_df = labelled.withColumns(
        {"draw": sample_key, "sampled": sample_key < sample_per_class}
    )

    base_weights = LexiconMatcher(base_lexicon).weights
    term_llrs = _select_discriminative_words(train_df, class_sizes) | dict.fromkeys(
        base_weights, _STRONG_EVIDENCE_LLR
    )
    terms = sorted(term_llrs)
    initial_lexicon = replace(
        base_lexicon, weights={term: base_weights.get(term, 0.0) for term in terms}
    )
    sample = _build_training_sample(train_df, initial_lexicon, sample_per_class)

    prior_scales = [
        _WEIGHT_PRIOR_SCALE * min(1, term_llrs[term] / _STRONG_EVIDENCE_LLR) ** 2
        for term in terms
    ]
    *weights, bias = _fit_logistic(
        sample,
        terms,
        class_sizes,
        start=np.array([*initial_lexicon.weights.values(), base_lexicon.bias]),
        spreads=np.array([*prior_scales, _BIAS_PRIOR_SCALE]),
    ).tolist()
    return Lexicon(
        {t: w for t, w in zip(terms, weights) if w > 0}, base_lexicon.exceptions, bias
    )


def _near_duplicate_weights(toxic_df: DataFrame) -> DataFrame:
    """Return each text's weight as ``share``: about 1/n in a cluster of n near-duplicates.

    A text's smallest shingle hashes form a bottom-k MinHash sketch, most of which it shares with
    its near-duplicates.
    """
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
    shingles = transform(
        starts, lambda pos: xxhash64(F.slice(words, pos, _SHINGLE_WORDS))
    )
    min_hashes = F.slice(sort_array(array_distinct(shingles)), 1, _SKETCH_SHINGLES)
    tokenised = toxic_df.select("digest", split(lower("text"), r"\s+").alias("words"))
    sketches = store_narrow_table(
        tokenised.select("digest", explode_outer(min_hashes).alias("shingle"))
    )
    shingle_counts = sketches.groupBy("shingle").count()
    return store_narrow_table(
        lookup_join(sketches, shingle_counts, ["shingle"], "inner", col("digest"))
        .groupBy("digest")
        .agg((1 / median("count")).alias("share"))
    )


def _log_likelihood_ratio(
    toxic_count: Column, toxic_size: float, clean_count: Column, clean_size: int
) -> Column:
    """Return a word's log-likelihood ratio, or null if below the minimum toxic count or lift."""
    toxic_rate = toxic_size / (toxic_size + clean_size)
    llr = sum(
        when(
            count > 0, count * log(count / ((toxic_count + clean_count) * rate))
        ).otherwise(0.0)
        for count, rate in ((toxic_count, toxic_rate), (clean_count, 1 - toxic_rate))
    )
    meets_min_lift = toxic_count * clean_size >= _MIN_LIFT * clean_count * toxic_size
    return when((toxic_count >= _MIN_DOCUMENTS) & meets_min_lift, llr)


def _select_discriminative_words(
    train_df: DataFrame, class_sizes: dict[bool, int]
) -> dict[str, float]:
    """Return the words that distinguish toxic from clean documents, with log-likelihood ratios.

    Many near-duplicates of one toxic text make all other abuse look rare, so each word is scored
    both by document count and by near-duplicate cluster count, and the higher score is used.

    There is no top-k limit. Words absent from the sample would be fitted with zero weight, so they
    are not collected, and the result grows with the sample rather than the corpus.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[dict]:
        normaliser = TextNormaliser()
        doc_frequencies = defaultdict(Counter)
        for row in batch.to_pylist():
            words = set(normaliser.fold(row["text"]).split())
            doc_frequencies[row["toxic"], row["sampled"], row["share"] or 0.0].update(
                words
            )
        for (is_toxic, is_sampled, doc_weight), words in doc_frequencies.items():
            counts = np.fromiter(words.values(), np.int64)
            yield {
                "word": pa.array(list(words), pa.string()),
                "toxic": counts * is_toxic,
                "clean": counts * (not is_toxic),
                "sampled": counts * is_sampled,
                "families": counts * doc_weight,
            }

    doc_weights = _near_duplicate_weights(train_df.filter("toxic"))
    num_clusters = doc_weights.agg(F.round(F.sum("share"), 6)).first()[0] or 1
    texts = train_df.join(broadcast_if_small(doc_weights), "digest", "left").drop(
        "digest", "draw"
    )
    doc_llr = _log_likelihood_ratio(
        F.sum("toxic"), class_sizes[True], F.sum("clean"), class_sizes[False]
    )
    cluster_llr = _log_likelihood_ratio(
        F.round(F.sum("families"), 6), num_clusters, F.sum("clean"), class_sizes[False]
    )
    schema = "word string, toxic long, clean long, sampled long, families double"
    word_scores = (
        map_batches(texts, count_doc_frequencies, schema)
        .filter(length("word") <= _MAX_WORD_LENGTH)
        .groupBy("word")
        .agg(
            when(F.sum("sampled") > 0, greatest(doc_llr, cluster_llr)).alias("evidence")
        )
        .dropna()
    )
    return dict(word_scores.collect())


def _build_training_sample(
    train_df: DataFrame, lexicon: Lexicon, sample_per_class: int
) -> pa.Table:
    """Collect each sampled document's label, distinct terms and length-scaled term counts."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(lexicon)
        for batch in batches:
            matches = [matcher.match(text) for text in batch["text"].to_pylist()]
            term_counts = [(Counter(terms), scale) for terms, scale in matches]
            terms = pa.array(
                [list(counts) for counts, _ in term_counts], pa.list_(pa.string())
            )
            values = [
                [count * scale for count in counts.values()]
                for counts, scale in term_counts
            ]
            features = batch.select(["toxic", "draw"]).append_column("terms", terms)
            yield features.append_column(
                "values", pa.array(values, pa.list_(pa.float64()))
            )

    schema = "toxic boolean, draw double, terms array<string>, values array<double>"
    features_df = train_df.filter("sampled").mapInArrow(extract_features, schema)
    return features_df.orderBy("draw").limit(2 * sample_per_class).toArrow()


def _fit_logistic(
    sample: pa.Table,
    terms: list[str],
    class_sizes: dict[bool, int],
    start: np.ndarray,
    spreads: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression and return the non-negative term weights followed by the bias.

    Computes the MAP estimate under normal priors with means ``start`` and standard deviations
    ``spreads``. Each iteration takes a Newton step using a diagonal bound on the Hessian, so all
    terms in a document can be updated at once without overshooting. Samples are reweighted to match
    the true class proportions.
    """
    is_toxic = sample["toxic"].to_numpy(zero_copy_only=False)
    toxic_rate = class_sizes[True] / sum(class_sizes.values())
    sample_counts = np.maximum(np.bincount(is_toxic, minlength=2), 1)
    sample_weights = (
        np.array([1 - toxic_rate, toxic_rate]) * len(is_toxic) / sample_counts
    )[is_toxic.astype(int)]

    doc_terms = sample["terms"].combine_chunks()
    doc_indices = np.arange(len(is_toxic))
    term_indices = pc.index_in(
        doc_terms.flatten(), pa.array(terms, pa.string())
    ).to_numpy()
    rows = np.append(doc_terms.value_parent_indices(), doc_indices)
    columns = np.append(term_indices, np.full_like(doc_indices, len(terms)))
    values = np.append(
        sample["values"].combine_chunks().flatten(), np.ones(len(is_toxic))
    )
    row_norms = np.bincount(rows, values * spreads[columns], len(is_toxic))
    lower_bounds = np.append(np.zeros(len(terms)), -np.inf)

    weights = start
    for _ in range(_ITERATIONS):
        logits = np.bincount(rows, values * weights[columns], len(is_toxic))
        errors = (1 + np.tanh(logits / 2)) / 2 - is_toxic
        gradient = np.bincount(
            columns, values * (sample_weights * errors)[rows], len(start)
        )
        curvature = np.bincount(
            columns,
            values * (sample_weights * abs(errors) * row_norms)[rows],
            len(start),
        )
        step = (gradient * spreads**2 + weights - start) / (curvature * spreads + 1)
        weights = np.maximum(weights - step, lower_bounds)
    return weights
