"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm import nearest_neighbours
from tripline.llm.corpus import read_corpus_table, text_or_empty
from tripline.llm.embedding_dedup import find_near_duplicate_vectors
from tripline.llm.html_extraction import extract_main_text
from tripline.llm.language_id import identify_languages, train_language_model
from tripline.llm.license_rules import FAMILY_PHRASES, RULES
from tripline.llm.license_scan import find_licenses
from tripline.llm.mixing import plan_mix
from tripline.llm.secret_scan import ENTROPY_KIND, SIGNATURES, find_secrets
from tripline.llm.sentence_pieces import PieceModel, encode_texts, load_piece_model
from tripline.llm.simhash import find_near_duplicate_texts
from tripline.llm.url_filter import UrlRule, filter_urls, split_url
from tripline.operators.joins import prepare_lookup_side

NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its group and its keep flag."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of signature matches and all spans."""

    def format_spans(secrets: Column) -> Column:
        entries = F.transform(
            secrets, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(entries, ",")

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret.kind == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    signature_matches = F.filter("secrets", lambda secret: secret.kind != ENTROPY_KIND)
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_findings(signature.kind) for signature in SIGNATURES),
        F.sha2(format_spans(signature_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(ENTROPY_KIND),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training.

    A document with a null id is in neither split: ``held_out`` is null, and it is not trained on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th id, with the measured recall."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    index = nearest_neighbours.build_index(embeddings)
    calibration = nearest_neighbours.calibrate(index, queries, NUM_NEIGHBOURS)
    return nearest_neighbours.search(
        index, queries, NUM_NEIGHBOURS, calibration.leaf_visits
    ).withColumns(
        {
            "leaf_visits": F.lit(calibration.leaf_visits),
            "sample_recall": F.lit(calibration.recall),
        }
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and family phrase positions, including suppressed matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    family_rule_ids = [
        i for i, rule in enumerate(RULES) if rule.pattern in FAMILY_PHRASES.values()
    ]
    family_matches = F.filter(
        "detections", lambda detection: detection.rule.isin(family_rule_ids)
    )
    return find_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches.start).cast("long").alias("first_word"),
        F.array_max(family_matches.start).cast("long").alias("last_word"),
        format_labels(family_matches.label).alias("base_labels"),
        format_labels(F.concat(family_matches.label, "licenses")).alias("labels"),
        "score",
        format_labels(F.col("licenses")).alias("resolved_labels"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    grouped_docs = find_near_duplicate_texts(
        read_corpus_table(spark, data_dir, "documents")
    )
    return grouped_docs.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return tokenize_and_verify(docs, load_piece_model(model_path))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mix using ``cycling_weights``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, cycling_weights(docs))
    draw_totals = plan.draws.groupBy("key", "repeat").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return plan.documents.join(draw_totals, ["key", "repeat"], "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.concat_ws(",", F.col("shards").cast("array<string>")).alias("shards"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from ``URL_RULES``, falling back to its host's reputation.

    Pages are joined to documents on the id at the end of the URL path. A page is bad if ``labels``
    marks its document as toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(F.greatest(F.col("quality") == 0, F.col("toxic") == 1)).alias("bad"))
    )
    doc_id = F.regexp_extract(
        split_url(text_or_empty("url"))[1], r"/([0-9]+)(?:/|\.html?)?\z", 1
    )
    outcomes = pages.select("url", doc_id.try_cast("long").alias("doc_id"))
    outcomes = outcomes.join(prepare_lookup_side(labels), "doc_id")
    return filter_urls(pages, outcomes, URL_RULES).drop("url")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the distinct sources in sorted order, nulls last."""
    window = Window.orderBy(F.asc_nulls_last("source"))
    weight = (F.row_number().over(window) - 1) % 3 + 1
    return docs.select("source").distinct().withColumn("weight", weight)


def tokenize_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` verification flag."""
    encoded = encode_texts(docs, model, verify=True).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
