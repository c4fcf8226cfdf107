"""Parse broker messages into documents and serialise records as messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.text import decode_strict, trim_whitespace
from tripline.operators.parsing import Fields, with_json_object
from tripline.operators.partitioning import repartition_by_size

# These columns uniquely identify a message. A redelivery is an exact duplicate row.
MESSAGE_ID = ("topic", "partition_no", "msg_offset")


def repartition_messages(messages: DataFrame, *topics: str) -> DataFrame:
    """Filter to ``topics``, if given, and make partitions small enough to parse and cache."""
    filtered = messages.filter(F.col("topic").isin(*topics)) if topics else messages
    sort_cols = ("topic", "appended_at", "partition_no", "msg_offset")
    return repartition_by_size(filtered, "msg_value", sort_cols)


def parse_messages(
    messages: DataFrame, topics: Sequence[str], fields: Fields
) -> DataFrame:
    """Decode messages from ``topics`` into ``text`` and parse their fields into ``doc``.

    A value that is not a JSON object gets a null ``doc`` and a ``reject_reason``.
    """
    reject_reason = (
        F.when(F.col("doc").isNotNull(), None)
        .when(
            F.col("msg_value").isNull() | (trim_whitespace(F.col("text")) == ""),
            "empty",
        )
        .when(F.col("text").isNull(), "not_utf8")
        .otherwise("not_object")
    )
    return (
        messages.filter(F.col("topic").isin(*topics))
        .withColumn("text", decode_strict(F.col("msg_value")))
        .transform(with_json_object, "doc", F.col("text"), fields)
        .withColumn("reject_reason", reject_reason)
    )


def documents(messages: DataFrame, topics: Sequence[str], fields: Fields) -> DataFrame:
    """Apply ``parse_messages`` and drop malformed messages. Redeliveries are not deduplicated."""
    parsed = parse_messages(messages, topics, fields)
    return parsed.filter(F.col("doc").isNotNull()).drop("reject_reason")


def field(name: str) -> Column:
    """Select a field of the ``doc`` struct, keeping the field name as the column name."""
    return F.col(f"doc.{name}")


def message_identity() -> Column:
    """Return the message ID as a ``topic/partition/offset`` string."""
    return F.concat_ws("/", *MESSAGE_ID)


def message_key() -> Column:
    """Decode the message key, returning null if it is missing, empty or invalid UTF-8."""
    return F.nullif(decode_strict(F.col("msg_key")), F.lit(""))


def to_messages(
    records: DataFrame,
    value: Column,
    timestamp: Column | str,
    key: Column | None = None,
) -> DataFrame:
    """Convert records to messages with a UTF-8 value and key. An empty key becomes null."""
    key_text = F.lit(None) if key is None else F.nullif(key, F.lit(""))
    return records.select(
        F.to_timestamp(timestamp).alias("appended_at"),
        key_text.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )
