"""Helpers for reading corpus tables and joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators.joins import prepare_lookup_side
from tripline.session import configure


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<table_name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def document_key(*content_cols: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash, since IDs may not be unique."""
    hash_inputs = [
        expr for name in content_cols for expr in (F.col(name), F.isnull(name))
    ]
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*hash_inputs).alias("digest"),
    )


def fetch_documents(docs: DataFrame, key: Column, selected: DataFrame) -> DataFrame:
    """Join each row of ``selected`` to its full source row, added as a ``document`` struct.

    ``selected`` must be materialized, with columns ``key`` and ``repeats`` (the key's row count in
    ``docs``). Only documents with duplicate keys are shuffled for deduplication.
    """
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    unique_docs = keyed_docs.join(
        prepare_lookup_side(selected.filter("repeats = 1")), "key"
    )
    duplicates = selected.filter("repeats > 1")
    if duplicates.isEmpty():
        return unique_docs
    duplicate_keys = prepare_lookup_side(duplicates.select("key").distinct())
    deduped_docs = keyed_docs.join(duplicate_keys, "key", "left_semi").dropDuplicates(
        ["key"]
    )
    return unique_docs.unionByName(deduped_docs.join(duplicates, "key"))


def flatten_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select a struct's fields followed by ``extra_cols``, which replace same-named fields."""
    fields = [
        c for c in df.schema[struct_col].dataType.names if c.lower() not in extra_cols
    ]
    return df.select(*(F.col(struct_col)[c].alias(c) for c in fields), *extra_cols)
