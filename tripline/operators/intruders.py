"""Detect allowed firewall connections from IP addresses recently seen on a honeypot."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.times import iso_time
from tripline.operators import timeline
from tripline.operators.firewall import is_allowed
from tripline.operators.messages import MESSAGE_ID, documents, field
from tripline.operators.parsing import Fields


def read_contacts(messages: DataFrame) -> DataFrame:
    """Return honeypot events and allowed firewall connections with a source IP and event time."""
    fields = Fields(["timestamp", "source_ip", "destination_ip", "action"])
    is_honeypot = F.col("topic").isin(*topics.HONEYPOT)
    return (
        documents(messages, topics.HONEYPOT + topics.FIREWALL, fields)
        .filter(is_honeypot | is_allowed(field("action")))
        .select(
            *MESSAGE_ID,
            iso_time(field("timestamp")).alias("event_time"),
            field("source_ip"),
            field("destination_ip"),
            is_honeypot.alias("on_honeypot"),
        )
        .dropna(subset=["event_time", "source_ip"])
    )


def detect_new_findings(
    incoming: DataFrame, existing: DataFrame, lookback: timedelta
) -> DataFrame:
    """Find firewall connections up to ``lookback`` after a honeypot event from the same source.

    Only findings that ``incoming`` adds or updates relative to ``existing`` are returned.
    """
    contacts = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False))
    )
    is_honeypot = F.col("on_honeypot")
    aggregates = {
        "honeypot_events": timeline.count(is_honeypot),
        "last_honeypot_time": timeline.greatest(
            F.when(is_honeypot, F.col("event_time"))
        ),
        "new_events": timeline.count(is_honeypot & F.col("is_new")),
    }
    window = timeline.TrailingWindow(["source_ip"], "event_time", lookback)
    return (
        timeline.trailing_aggregates(contacts, ~is_honeypot, window, aggregates)
        .filter("honeypot_events > 0 AND (is_new OR new_events > 0)")
        .drop("on_honeypot", "is_new", "new_events")
    )
