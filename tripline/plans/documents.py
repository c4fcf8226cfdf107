"""Jobs for raw topic documents: schema validation, search and delivery audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import may_contain_word
from tripline.operators import delivery, indexing
from tripline.operators.conform import FIREWALL, HONEYPOT, SIEM, conform
from tripline.operators.drift import compute_field_drift
from tripline.operators.firewall import summarize_traffic_by_rule
from tripline.operators.joins import deduplicate_by_keys
from tripline.operators.messages import MESSAGE_ID
from tripline.operators.rejects import accepted
from tripline.session import resolve_output_root
from tripline.sources import layouts
from tripline.sources.indexes import read_index
from tripline.sources.inputs import read_table
from tripline.sources.tables import Table

DEFAULT_INDEX_PATTERNS = (
    "honeypot-cowrie-*",
    "honeypot-*",
    "firewall-*",
    "siem-*",
    "*-2025.01",
)
# Search terms for a command that downloads a file and makes it executable.
DROPPER_TERMS = ("wget", "chmod")


def _messages(
    spark: SparkSession, data_dir: str, topic_names: Sequence[str]
) -> DataFrame:
    """Read messages from the given topics, deduplicated by message ID."""
    messages = read_table(spark, data_dir, "topic_messages").filter(
        F.col("topic").isin(*topic_names)
    )
    return deduplicate_by_keys(messages, MESSAGE_ID)


def validate_honeypot_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast honeypot documents to their schema, reporting the failing field of invalid ones."""
    return conform(_messages(spark, data_dir, HONEYPOT.topics), HONEYPOT)


def validate_firewall_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast firewall documents to their schema, reporting the failing field of invalid ones."""
    return conform(_messages(spark, data_dir, FIREWALL.topics), FIREWALL)


def validate_siem_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast SIEM documents to their schema, reporting the failing field of invalid ones."""
    return (
        conform(_messages(spark, data_dir, SIEM.topics), SIEM)
        .withColumn("indicators", F.size("indicators"))
        .withColumnRenamed("indicators", "indicator_count")
    )


def index_and_get_latest_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Sequence[str] = DEFAULT_INDEX_PATTERNS,
) -> DataFrame:
    """Index the raw topics, then return the hit count and latest document per index pattern."""
    output_root = resolve_output_root(spark, output_dir)
    prepared_docs = indexing.prepare_for_index(_messages(spark, data_dir, topics.RAW))
    Table(spark, output_root, layouts.INDEXES).append_unseen(accepted(prepared_docs))
    return indexing.get_latest_documents(
        read_index(spark, output_root, *patterns), patterns
    )


def index_text_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DROPPER_TERMS
) -> DataFrame:
    """Find valid honeypot documents whose raw log contains all search terms."""
    messages = read_table(spark, data_dir, "topic_messages")
    for term in terms:
        messages = messages.filter(
            may_contain_word(F.col("msg_value").cast("string"), term)
        )
    docs = conform(messages, HONEYPOT)
    hits = indexing.search_text(docs, terms).filter(F.col("bad_field").isNull())
    return hits.select(*MESSAGE_ID, "event_time", "source_ip", "term_hits").distinct()


def search_indexes(
    spark: SparkSession, index_dir: str, pattern: str = "*", terms: Sequence[str] = ()
) -> DataFrame:
    """Search stored indexes matching ``pattern`` for documents whose raw log contains all terms.

    ``index_dir`` is the output directory of an indexing job. No other input is read.
    """
    docs = read_index(spark, index_dir, pattern)
    return (
        indexing.search_text(docs, terms)
        if terms
        else docs.withColumn("term_hits", F.lit(0))
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List observed fields and types per monthly index, flagging any missing from its template."""
    return compute_field_drift(_messages(spark, data_dir, topics.RAW))


def report_firewall_rule_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily connections, blocks and bytes for each firewall vendor and rule."""
    return summarize_traffic_by_rule(
        conform(read_table(spark, data_dir, "topic_messages"), FIREWALL)
    )


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and redeliveries per partition to find skipped or replayed messages."""
    return delivery.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def reconcile_shipper_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match duplicate honeypot events published by two shippers, and select one copy of each."""
    return delivery.reconcile_shipments(read_table(spark, data_dir, "topic_messages"))
