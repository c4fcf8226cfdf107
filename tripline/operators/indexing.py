"""Route documents to monthly indexes and search them."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.json_fields import with_fields
from tripline.functions.text import matches_wildcard
from tripline.operators.conform import (
    TEMPLATES,
    Template,
    template_fields,
    typed_columns,
)
from tripline.operators.joins import union_by_name
from tripline.operators.messages import MESSAGE_ID, message_key, parse_messages

_TYPE_MISMATCH_PREFIX = "bad_"


def attach_topic_metadata(messages: DataFrame) -> DataFrame:
    """Add a ``kafka_metadata`` struct with each message's topic, partition, offset and key."""
    metadata = F.struct(
        "topic",
        F.col("partition_no").alias("partition"),
        F.col("msg_offset").alias("offset"),
        message_key().alias("key"),
    )
    return messages.withColumn("kafka_metadata", metadata)


def index_name() -> Column:
    """Name the index by topic and arrival month, so clock skew cannot create spurious indexes."""
    return F.concat_ws("-", "topic", F.date_format("appended_at", "yyyy.MM"))


def is_type_mismatch() -> Column:
    """Check whether ``reject_reason`` is a field type mismatch rather than a parse failure."""
    return F.col("reject_reason").startswith(_TYPE_MISMATCH_PREFIX)


def prepare_for_index(
    messages: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add typed columns and an index name, or a ``reject_reason``, for the templates' topics.

    ``document`` is the full JSON object, including unmapped fields, with ``kafka_metadata`` set.
    """
    raw_topics = [topic for template in templates for topic in template.topics]
    parsed = parse_messages(
        messages, raw_topics, template_fields(templates, "kafka_metadata")
    )
    typed = attach_topic_metadata(parsed).select(
        *messages.columns,
        "reject_reason",
        "kafka_metadata",
        index_name().alias("index_name"),
        with_fields(F.col("text"), F.col("doc"), ["kafka_metadata"]).alias("document"),
        *typed_columns(templates),
    )
    mismatch_reason = F.concat(F.lit(_TYPE_MISMATCH_PREFIX), "bad_field")
    return typed.withColumn(
        "reject_reason", F.coalesce("reject_reason", mismatch_reason)
    )


def get_latest_documents(indexed: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return the hit count and latest document for each wildcard index pattern.

    Each index is aggregated only once, however many patterns match it.
    """
    doc_ref = F.struct("index_name", *MESSAGE_ID, "event_time").alias("found")
    newest_first = F.struct(-F.unix_micros("event_time"), *MESSAGE_ID, doc_ref)
    conditions = {
        pattern: matches_wildcard(F.col("index_name"), pattern) for pattern in patterns
    }
    matched = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in conditions.items()])
    )
    index_stats = (
        indexed.groupBy("index_name")
        .agg(
            F.count("*").alias("hits"),
            F.min(F.when(F.col("event_time").isNotNull(), newest_first)).alias(
                "newest"
            ),
        )
        .select(F.explode(matched).alias("index_pattern"), "hits", "newest")
    )
    zero_hit_defaults = indexed.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(patterns))).alias("index_pattern"), F.lit(0).alias("hits")
    )
    return (
        union_by_name(index_stats, zero_hit_defaults)
        .groupBy("index_pattern")
        .agg(F.sum("hits").alias("total_hits"), F.min("newest").alias("newest"))
        .select("index_pattern", "total_hits", "newest.found.*")
    )


def search_text(
    docs: DataFrame, terms: Sequence[str], column: str = "raw_log"
) -> DataFrame:
    """Return documents containing every term as a whole word, counting matches in ``term_hits``.

    A word is a maximal run of ASCII letters and digits. Matching is case-insensitive.
    """
    words = dict.fromkeys(term.lower() for term in terms)
    if not words or not all(re.fullmatch("[a-z0-9]+", word) for word in words):
        raise ValueError(
            f"Search terms must be words of ASCII letters and digits: {terms}"
        )
    hits = [
        F.regexp_count(column, F.lit(f"(?i)(?<![a-z0-9]){word}(?![a-z0-9])"))
        for word in words
    ]
    return docs.filter(F.array_min(F.array(*hits)) > 0).withColumn(
        "term_hits", sum(hits)
    )


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Return total and geolocated hit counts per index, with the latest hit's time and raw log.

    Ties on event time are broken by the smallest raw log.
    """
    newest_first = (F.isnull("event_time"), -F.unix_micros("event_time"))
    latest_hit = F.min(F.struct(*newest_first, F.isnull("raw_log"), "raw_log"))
    return hits.groupBy("index_name").agg(
        F.count("*").alias("total_hits"),
        F.count("latitude").alias("located_hits"),
        F.max("event_time").alias("newest_time"),
        latest_hit["raw_log"].alias("newest_raw_log"),
    )
