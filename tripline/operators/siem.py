"""Extract indicators and incidents from SIEM documents, and count sightings of reported addresses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import (
    as_number,
    as_text,
    is_object,
    is_string,
    get_field,
    get_field_text,
    coerce_to_list,
)
from tripline.functions.severity import highest_severity
from tripline.functions.times import iso_time
from tripline.functions.values import collect_sorted_set
from tripline.operators.graph_algorithms import connected_components
from tripline.operators.joins import prepare_lookup_side
from tripline.operators.messages import MESSAGE_ID, documents, field
from tripline.operators.parsing import Fields
from tripline.session import materialize

# Minimum confidence for an indicator to be actionable.
TRUSTED_CONFIDENCE = 0.5

_INDICATOR_FIELDS = Fields(texts=["correlation_id"], variants=["indicators"])


def parse_assets(value: Column) -> Column:
    """Extract the string values from a field containing one asset or an array of assets."""
    strings = F.filter(coerce_to_list(value), is_string)
    return strings.cast("array<string>")


def parse_indicators(value: Column) -> Column:
    """Parse a field containing one indicator or an array of indicators into typed structs.

    ``place`` is the zero-based index in the original array, before non-object elements are dropped.
    """

    def parse_indicator(element: Column, index: Column) -> Column:
        indicator = F.struct(
            index.alias("place"),
            as_text(get_field(element, "type")).alias("type"),
            as_text(get_field(element, "value")).alias("value"),
            as_number(get_field_text(element, "confidence")).alias("confidence"),
        )
        return F.when(is_object(element), indicator)

    return F.filter(
        F.transform(coerce_to_list(value), parse_indicator), lambda x: x.isNotNull()
    )


def _filter_trusted_indicators(indicators: Column, min_confidence: float) -> Column:
    return F.filter(
        indicators, lambda indicator: indicator["confidence"] >= min_confidence
    )


def explode_indicators(
    messages: DataFrame, types: Sequence[str], min_confidence: float
) -> DataFrame:
    """Return one row per delivered indicator, filtered on the indicator's own type and confidence."""
    trusted = _filter_trusted_indicators(
        parse_indicators(field("indicators")), min_confidence
    )
    return (
        documents(messages, topics.SIEM, _INDICATOR_FIELDS)
        .select(*MESSAGE_ID, "appended_at", field("correlation_id"), F.inline(trusted))
        .filter(F.col("type").isin(*types))
        .select(
            *MESSAGE_ID,
            "appended_at",
            F.col("place").alias("indicator_no"),
            "correlation_id",
            F.col("type").alias("indicator_type"),
            F.col("value").alias("indicator_value"),
            "confidence",
        )
    )


def merge_incidents(messages: DataFrame) -> DataFrame:
    """Merge documents from all vendors into one incident per correlation ID.

    Each document is exploded into a header row, one row per asset and one per indicator. A single
    ``distinct`` then drops redeliveries and duplicates, distributing the work across all tasks even
    if the documents are skewed toward one incident.
    """
    fields = Fields(
        texts=("correlation_id", "timestamp", "confidence", "severity", "siem_vendor"),
        variants=["indicators"],
        exact=["assets_affected"],
    )
    return (
        documents(messages, topics.SIEM, fields)
        .select(field("correlation_id"), _document_parts().alias("parts"))
        .filter(F.col("correlation_id").isNotNull())
        .select("correlation_id", F.inline_outer("parts"))
        .distinct()
        .groupBy("correlation_id")
        .agg(
            F.count("header").alias("document_count"),
            F.min("header.time").alias("first_seen"),
            F.max("header.time").alias("last_seen"),
            highest_severity(F.col("header.severity")).alias("severity"),
            F.max("header.confidence").alias("max_confidence"),
            collect_sorted_set("header.siem_vendor").alias("siem_vendors"),
            collect_sorted_set("asset").alias("assets"),
            F.count(F.when(F.col("type").isNotNull(), F.col("value"))).alias(
                "indicator_count"
            ),
        )
    )


def _document_parts() -> Column:
    """Build an array of the document's ``header``, each ``asset`` and each indicator's type and value."""
    header = F.struct(
        *MESSAGE_ID,
        iso_time(field("timestamp")).alias("time"),
        as_number(field("confidence")).alias("confidence"),
        field("severity"),
        field("siem_vendor"),
    )

    def build_part(**columns: Column) -> Column:
        names = ("header", "asset", "type", "value")
        return F.struct(*[columns.get(name, F.lit(None)).alias(name) for name in names])

    return F.concat(
        F.array(build_part(header=header)),
        F.transform(
            parse_assets(field("assets_affected")),
            lambda asset: build_part(asset=asset),
        ),
        F.transform(
            parse_indicators(field("indicators")),
            lambda indicator: build_part(
                type=indicator["type"], value=indicator["value"]
            ),
        ),
    )


def find_campaigns(messages: DataFrame, min_confidence: float) -> DataFrame:
    """Group incidents that share trusted indicators, directly or transitively.

    Incidents that share an indicator are linked only to the one with the lowest correlation ID,
    rather than pairwise.
    """
    trusted = _filter_trusted_indicators(
        parse_indicators(field("indicators")), min_confidence
    )
    incident_indicators = materialize(
        documents(messages, topics.SIEM, _INDICATOR_FIELDS)
        .select(field("correlation_id"), F.inline_outer(trusted))
        .filter(F.col("correlation_id").isNotNull())
        .select("correlation_id", "type", "value")
        .distinct()
    )
    shared_indicators = (
        incident_indicators.groupBy("type", "value")
        .agg(F.min("correlation_id").alias("dst"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = incident_indicators.join(
        prepare_lookup_side(shared_indicators), ["type", "value"]
    ).select(F.col("correlation_id").alias("src"), "dst")
    members = connected_components(edges).toDF("correlation_id", "campaign_id")
    sizes = members.groupBy("campaign_id").agg(F.count("*").alias("campaign_size"))
    return (
        incident_indicators.select("correlation_id")
        .distinct()
        .join(
            members.join(prepare_lookup_side(sizes), "campaign_id"),
            "correlation_id",
            "left",
        )
        .select(
            "correlation_id",
            F.coalesce("campaign_id", "correlation_id").alias("campaign_id"),
            F.coalesce("campaign_size", F.lit(1)).alias("campaign_size"),
        )
    )


def count_sightings(indicators: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count the events that reference each address in the output of ``explode_indicators``."""
    reported = indicators.filter(F.col("indicator_value").isNotNull())
    addresses = materialize(
        reported.groupBy(F.col("indicator_value").alias("address")).agg(
            F.min("appended_at").alias("reported_at")
        )
    )
    counts = {
        "sightings": F.count("*"),
        "as_source": F.count_if("is_source"),
        "as_destination": F.count_if("is_destination"),
        "earlier_sightings": F.count_if("is_earlier"),
    }
    sightings = (
        raw_events.withColumn(
            "address", F.explode(F.array("source_ip", "destination_ip"))
        )
        .join(prepare_lookup_side(addresses), "address")
        .select(
            "address",
            "event_id",
            "event_time",
            (F.col("address") == F.col("source_ip")).alias("is_source"),
            (F.col("address") == F.col("destination_ip")).alias("is_destination"),
            (F.col("event_time") < F.col("reported_at")).alias("is_earlier"),
        )
        .distinct()
        .groupBy("address")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min("event_time").alias("first_sighting"),
            F.max("event_time").alias("last_sighting"),
        )
    )
    return addresses.join(sightings, "address", "left").fillna(0, list(counts))
