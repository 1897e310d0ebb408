"""Queries that run the corpus operators with production settings on full tables in a directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Large outputs, such as cleaned
texts and lists of spans, are reported as counts and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from orderloom.llm import language_id, mixing
from orderloom.llm.decontamination import find_contamination, count_covered_words
from orderloom.llm.embedding_dedup import near_duplicate_vectors
from orderloom.llm.jaccard_join import jaccard_join
from orderloom.llm.pseudonyms import pseudonymise
from orderloom.llm.repeated_text import remove_repeats
from orderloom.llm.secret_scan import RULES, find_secrets
from orderloom.llm.steps import store
from orderloom.llm.toxicity import Lexicon, score_toxicity
from orderloom.llm.toxicity_training import train_lexicon
from orderloom.session import repartition_if_small

PSEUDONYM_KEY_SETTING = "spark.orderloom.pseudonym.secret"
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table at ``<sf_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, sf_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. The default is public and only safe for demos."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, "demonstration")


def train_corpus_lexicon(spark: SparkSession, docs: DataFrame, sf_dir: str) -> Lexicon:
    """Train a toxicity lexicon on 80% of the labels, holding out 20% for evaluation."""
    return train_lexicon(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~_in_fold(5, 0))
    )


def plan_weighted_mix(sizes: DataFrame) -> mixing.MixPlan:
    """Plan a corpus-sized mix with round-robin ``SOURCE_WEIGHTS`` and at most three epochs."""
    return mixing.plan_mix(
        sizes, mixing.cycling_weights(sizes, SOURCE_WEIGHTS), max_epochs=3
    )


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document after removing all repeated 400-byte substrings.

    Repeated passages of over 50 words are also counted, including those too short to be removed.
    """
    passage_bytes = aggregate(
        "passages", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(_read_documents(spark, sf_dir), length=400, words=51).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, sf_dir).withColumn("held_out", _in_fold(4, 2))
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    inputs = docs.select("doc_id", "held_out", "lang", "text")
    scored = store(language_id.predict_language(inputs, model).drop("text"))
    model = language_id.calibrate_thresholds(model, scored.filter(~col("held_out")))
    thresholded = language_id.reject_low_confidence(scored, model)
    return thresholded.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_accepted"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's plaintext secrets by kind, and list plaintext and encoded spans."""

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    def count_by_kind(kind: str) -> Column:
        return (
            size(F.filter(plaintext, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext = F.filter("secrets", lambda s: size(s.layers) == 0)
    return find_secrets(_read_documents(spark, sf_dir)).select(
        "doc_id",
        *map(count_by_kind, RULES),
        sha2(format_spans(plaintext), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    joined = jaccard_join(_read_documents(spark, sf_dir), width=3, threshold=0.9)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes under ``plan_weighted_mix``."""
    sizes = mixing.measure(_read_documents(spark, sf_dir))
    return (
        plan_weighted_mix(sizes)
        .assign(sizes, id_column="id")
        .select(
            col("row.id").alias("doc_id"),
            "row.size",
            "source_size",
            "target",
            (col("row.size") * col("repeats")).alias("taken"),
            "repeats",
        )
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors with cosine similarity of at least 0.95, picking one to keep per cluster."""
    return near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pseudonymised text with the count and types of PII values replaced."""
    rewritten = pseudonymise(_read_documents(spark, sf_dir), get_pseudonym_key(spark))
    count = size("replaced").cast("long").alias("n_replaced")
    return rewritten.select(
        "doc_id", "text", count, array_join("replaced", ",").alias("kinds")
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using the lexicon from ``train_corpus_lexicon``."""
    docs = _read_documents(spark, sf_dir)
    return score_toxicity(docs, train_corpus_lexicon(spark, docs, sf_dir)).select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching items."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    with_matches = find_contamination(
        _read_documents(spark, sf_dir), benchmark, window=10
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return with_matches.select(
        "doc_id",
        "n_words",
        count_covered_words(col("matches")).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("matches") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.words")).alias("longest_match"),
    )
