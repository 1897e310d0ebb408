"""Pipeline that turns raw documents into a training data mix.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. ``sf_dir`` is
the input table directory, from which the stages also read ``labels`` and ``benchmark``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.jaccard_join import drop_near_duplicates
from orderloom.llm.mixing import measure
from orderloom.llm.pseudonyms import pseudonymise
from orderloom.llm.queries import (
    train_corpus_lexicon,
    get_pseudonym_key,
    read_corpus_table,
    plan_weighted_mix,
)
from orderloom.llm.steps import store
from orderloom.llm.toxicity import drop_toxic
from orderloom.session import repartition_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels. Empty documents are kept."""
    docs = repartition_if_small(docs)
    return drop_toxic(docs, train_corpus_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles with a Jaccard similarity threshold of 0.8.

    The first document of each cluster is kept, as are empty documents.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the entire item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII in ``text`` and update ``n_chars`` for changed rows; keep other columns."""
    pseudonymised_df = pseudonymise(
        docs.select("text", struct("*").alias("row")), get_pseudonym_key(spark)
    )
    n_chars = when(size("replaced") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return pseudonymised_df.select(
        [updated_columns.get(c, col("row")[c]).alias(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``epoch`` indexes the copies."""
    return plan_weighted_mix(measure(docs)).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
