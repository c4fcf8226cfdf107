"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.corpus import read_corpus_table, flatten_struct
from tripline.llm.language_id import filter_by_language, train_language_model
from tripline.llm.mixing import apply_mix, plan_mix
from tripline.llm.queries import cycling_weights, tokenize_and_verify
from tripline.llm.secret_scan import find_secrets, redact
from tripline.llm.sentence_pieces import load_piece_model
from tripline.llm.simhash import drop_near_duplicates
from tripline.session import scratch_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a confident language prediction and set ``lang`` to that prediction.

    The model is trained on the labelled documents, so rows with a null ``lang`` can still be kept,
    but the result is empty if no row is labelled. Rows with null text or no letters are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest-id row of each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``; other rows are unchanged."""
    scanned_df = find_secrets(docs.select(F.struct("*").alias("document"), "text"))
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    redacted_document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    document = F.when(F.size("secrets") > 0, redacted_document).otherwise(
        F.col("document")
    )
    return flatten_struct(redacted_df.select(document.alias("document")), "document")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, preserving its id, in shuffled shard order.

    Null is treated as a regular source. Documents with no words are never sampled.
    """
    nested_df = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    return flatten_struct(
        apply_mix(nested_df, plan_mix(docs, cycling_weights(docs))), "document"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text and verify the round trip. Null text produces no token ids."""
    return tokenize_and_verify(
        docs.select("doc_id", "lang", "source", "text"), load_piece_model()
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
