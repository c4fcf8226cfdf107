"""Normalize documents from all raw topics into a common event schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import as_text, get_field
from tripline.functions.network import is_ipv4
from tripline.functions.times import iso_time, month_of
from tripline.operators.messages import field, parse_messages
from tripline.operators.parsing import Fields

# Candidate fields for the event type and source IP across feeds; the first non-null one is used.
TYPE_FIELDS = ("event_type", "eventid", "attack_type", "action")
SOURCE_FIELDS = ("source_ip", "src_ip")
# The columns of ``raw_events`` that are left null.
UNPOPULATED_COLUMNS = ("username", "risk_score", "verdict")

_PARTITION_BITS, _OFFSET_BITS = 15, 44


def unify_events(messages: DataFrame) -> DataFrame:
    """Add the ``raw_events`` columns to raw messages, setting ``reject_reason`` on invalid ones."""

    def coalesce_fields(*names: str) -> Column:
        return F.coalesce(*map(field, names))

    def ipv4_or_null(text: Column) -> Column:
        return F.when(is_ipv4(text), text)

    fields = Fields(
        texts=(*TYPE_FIELDS, *SOURCE_FIELDS, "timestamp", "severity", "destination_ip"),
        variants=["geolocation"],
    )
    columns = {
        **dict.fromkeys(UNPOPULATED_COLUMNS, F.lit(None)),
        "event_id": _event_id(),
        "ingested_at": F.col("appended_at"),
        "event_time": F.coalesce(iso_time(field("timestamp")), "appended_at"),
        "source_type": F.substring_index("topic", "-", 1),
        "event_type": coalesce_fields(*TYPE_FIELDS),
        "severity": F.nullif(F.lower(field("severity")), F.lit("")),
        "source_ip": ipv4_or_null(coalesce_fields(*SOURCE_FIELDS)),
        "destination_ip": ipv4_or_null(field("destination_ip")),
        "country": as_text(get_field(field("geolocation"), "country")),
    }
    return (
        parse_messages(messages, topics.RAW, fields)
        .withColumns(columns)
        .withColumn("month", month_of("event_time"))
        .drop("text", "doc")
    )


def _event_id() -> Column:
    """Bit-pack a message's topic, partition and offset into a deterministic ID.

    If the partition or offset is out of range, fall back to a hash. The hash is always negative,
    so it cannot collide with a packed ID.
    """
    topic_index = F.array_position(F.lit(list(topics.RAW)), F.col("topic"))
    partition = F.col("partition_no")
    offset = F.col("msg_offset")
    in_range = partition.between(0, 2**_PARTITION_BITS - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    packed_id = (
        F.shiftleft(F.shiftleft(topic_index, _PARTITION_BITS) + partition, _OFFSET_BITS)
        + offset
    )
    return F.when(in_range, packed_id).otherwise(
        F.xxhash64(topic_index, partition, offset).bitwiseOR(-(2**63))
    )
