"""Quarantine invalid records so that they do not block a feed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.session import cached


@contextmanager
def split_rejects(
    records: DataFrame, raw: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the accepted and rejected records, split on whether ``reject_reason`` is set.

    The records are cached within the context, so writing both outputs parses them only once. The
    ``raw`` column, which holds the original record, is populated for rejects only.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    with cached(records.withColumn(raw, F.when(is_rejected, F.col(raw)))) as parsed:
        yield accepted(parsed), parsed.filter(is_rejected)


def accepted(records: DataFrame) -> DataFrame:
    """Return the records without a ``reject_reason``."""
    return records.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def with_outcome(records: DataFrame, producer: str, id_col: str, raw: str) -> DataFrame:
    """Project a producer's parsed records onto the outcome schema shared by all producers."""
    return records.select(
        F.lit(producer).alias("producer"),
        F.col(id_col).alias("record_id"),
        "received_at",
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col(raw).cast("binary")).alias(
            "record"
        ),
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute the record count, share of the daily total and lowest ID per producer, day and outcome."""
    counts = outcomes.groupBy(
        "producer",
        F.to_date("received_at").alias("received_date"),
        F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"),
    ).agg(F.count("*").alias("records"), F.min("record_id").alias("first_id"))
    daily_total = F.sum("records").over(Window.partitionBy("producer", "received_date"))
    return counts.select(
        "producer",
        "received_date",
        "outcome",
        "records",
        (F.col("records") / daily_total).alias("share"),
        "first_id",
    )
