"""Geolocation and reputation enrichment for event source IPs."""

from ipaddress import IPv4Network

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.network import ipv4_to_number
from tripline.functions.values import array_or_empty
from tripline.operators.ranges import RangeLookup

# Built-in reputation list: attacks from these internal CIDR blocks are rated suspicious.
INTERNAL_BLOCKS = ("10.0.0.0/8", "192.168.0.0/16")
INTERNAL_RATING = ("suspicious", ["internal"], 0.7)
UNKNOWN_RATING = ("unknown", [], 0.0)


def build_geo_lookup(geo_ranges: DataFrame) -> RangeLookup:
    """Build an IP-to-location lookup. On overlap, the highest ``ip_start`` takes precedence."""
    location = F.struct(
        "country",
        "city",
        F.coalesce("latitude", F.lit(0.0)).alias("latitude"),
        F.coalesce("longitude", F.lit(0.0)).alias("longitude"),
    )
    return RangeLookup(geo_ranges, precedence=F.bitwise_not("ip_start"), value=location)


def enrich_geo(
    events: DataFrame, locations: RangeLookup, address: str = "source_ip"
) -> DataFrame:
    """Add a ``geolocation`` struct, which is null if the address is invalid or matches no range."""
    return locations.attach(events, address, "geolocation")


def enrich_reputation(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add each source IP's reputation from the first matching CIDR block in list order."""
    entry = F.struct(
        "list_position",
        "reputation",
        array_or_empty(F.col("categories")).alias("categories"),
        "confidence",
    )
    lookup = RangeLookup.of_blocks(
        blocks, precedence=F.col("list_position"), value=entry
    )
    default_entry = F.struct(
        F.lit(None).alias("list_position"), *_rating_columns(*UNKNOWN_RATING)
    )
    return (
        lookup.attach(events, "source_ip", "entry")
        .withColumn("entry", F.coalesce("entry", default_entry))
        .select(*events.columns, "entry.*")
    )


def builtin_reputation(address: Column) -> Column:
    """Return ``struct(reputation, categories, confidence)`` from the built-in list (no join)."""
    ip_number = ipv4_to_number(address)
    is_internal = F.lit(False)
    for block in map(IPv4Network, INTERNAL_BLOCKS):
        is_internal |= ip_number.between(
            int(block.network_address), int(block.broadcast_address)
        )
    return F.when(is_internal, F.struct(*_rating_columns(*INTERNAL_RATING))).otherwise(
        F.struct(*_rating_columns(*UNKNOWN_RATING))
    )


def _rating_columns(
    reputation: str, categories: list[str], confidence: float
) -> list[Column]:
    return [
        F.lit(reputation).alias("reputation"),
        F.lit(categories).cast("array<string>").alias("categories"),
        F.lit(confidence).alias("confidence"),
    ]


def summarize_daily_origins(events: DataFrame, locations: RangeLookup) -> DataFrame:
    """Aggregate events, severe events, sources, daily share and top city per day and country.

    ``events`` must have ``event_date``, ``source_ip`` and ``severe``. Events are pre-aggregated
    by source IP. Each source maps to one city, so all counts are additive in later rollups.
    """
    count_columns = ("event_count", "severe_events", "sources")
    sums = [F.sum(name).alias(name) for name in count_columns]
    by_source = events.groupBy("event_date", "source_ip").agg(
        F.count("*").alias("event_count"),
        F.count_if("severe").alias("severe_events"),
        F.col("source_ip").isNotNull().cast("bigint").alias("sources"),
    )
    by_city = (
        enrich_geo(by_source, locations)
        .groupBy("event_date", "geolocation.country", "geolocation.city")
        .agg(*sums)
    )
    top_city = F.min(
        F.when(F.col("city").isNotNull(), F.struct(-F.col("event_count"), "city"))
    )
    daily_total = F.sum("event_count").over(Window.partitionBy("event_date"))
    return (
        by_city.groupBy("event_date", "country")
        .agg(*sums, top_city["city"].alias("top_city"))
        .select(
            "event_date",
            "country",
            *count_columns,
            (F.col("event_count") / daily_total).alias("day_share"),
            "top_city",
        )
    )
