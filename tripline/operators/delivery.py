"""Delivery checks: missing and redelivered offsets, duplicate events, and feed inactivity."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.times import floor_to, seconds_between, window_start
from tripline.operators.messages import MESSAGE_ID, documents, field
from tripline.operators.parsing import Fields, with_json_object

OFFSETS_PER_BLOCK = 2**16


def audit_offsets(
    messages: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count deliveries, distinct messages and offset gaps per topic partition.

    Gaps are detected within blocks of offsets first and then between blocks, so a large
    partition is never sorted in a single task.
    """
    offsets = messages.groupBy(*MESSAGE_ID).agg(F.count("*").alias("deliveries"))
    single_offset_ranges = offsets.withColumns(
        {
            "block": floor_to(F.col("msg_offset"), block_size),
            "messages": F.lit(1),
            "first_offset": F.col("msg_offset"),
            "last_offset": F.col("msg_offset"),
            **{name: F.lit(0) for name in ("gaps", "missing_offsets", "longest_gap")},
        }
    )
    block_ranges = _merge_offset_ranges(
        single_offset_ranges, "topic", "partition_no", "block"
    )
    return _merge_offset_ranges(block_ranges, "topic", "partition_no")


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge disjoint offset ranges into one row per key, accumulating the gaps between them."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn("gap", F.zeroifnull(F.col("first_offset") - previous_end - 1))
        .groupBy(*keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
            F.sum(F.col("missing_offsets") + F.col("gap")).alias("missing_offsets"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def reconcile_shipments(messages: DataFrame) -> DataFrame:
    """Match the normalised and raw copies of each honeypot event and select one to keep.

    A normalised copy carries the original line in ``raw_log``. Normalised copies take
    precedence, with ties broken by earliest arrival.
    """
    key_fields = {
        "session": "session_id",
        "timestamp": "log_timestamp",
        "eventid": "event_type",
    }
    is_raw_copy = F.col("original").isNull()
    copies = (
        documents(messages, [topics.COWRIE], Fields([*key_fields, "raw_log"]))
        .transform(
            with_json_object, "original", field("raw_log"), Fields(list(key_fields))
        )
        .select(
            *[
                F.when(is_raw_copy, field(name))
                .otherwise(F.col("original")[name])
                .alias(column)
                for name, column in key_fields.items()
            ],
            is_raw_copy.alias("shipped"),
            "appended_at",
            "partition_no",
            "msg_offset",
        )
        .distinct()
        .dropna(subset=list(key_fields.values()))
    )
    preferred_copy = F.min(
        F.struct("shipped", "appended_at", "partition_no", "msg_offset")
    )
    return copies.groupBy(*key_fields.values()).agg(
        F.count_if(~F.col("shipped")).alias("normalised_copies"),
        F.count_if("shipped").alias("shipped_copies"),
        preferred_copy["partition_no"].alias("kept_partition"),
        preferred_copy["msg_offset"].alias("kept_offset"),
    )


def find_feed_gaps(log_lines: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find periods of inactivity longer than ``gap_threshold`` for each host and feed.

    An ongoing gap is measured up to the latest timestamp in the table. A qualifying gap cannot
    fit inside a window of length ``gap_threshold``, so only the first and last ``received_at``
    of each window are compared.
    """
    feed_keys = ("host_name", "feed")
    max_received_at = log_lines.agg(F.max("received_at")).scalar()
    resumed_at = F.lead("first_line").over(
        Window.partitionBy(*feed_keys).orderBy("first_line")
    )
    gap_seconds = seconds_between(
        "silent_from", F.coalesce("resumed_at", max_received_at)
    )
    return (
        log_lines.filter(F.col("host_name").isNotNull())
        .groupBy(*feed_keys, window_start("received_at", gap_threshold))
        .agg(
            F.min("received_at").alias("first_line"),
            F.max("received_at").alias("silent_from"),
        )
        .select(*feed_keys, "silent_from", resumed_at.alias("resumed_at"))
        .filter(gap_seconds > gap_threshold.total_seconds())
        .withColumn("silent_hours", gap_seconds / 3600)
    )
