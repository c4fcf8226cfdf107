"""Volume baselines and single-pass, sketch-based aggregations that minimize shuffle."""

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.times import HOUR, seconds_between, window_start
from tripline.operators.events import deduplicate_events, filter_with_time_and_source

BASELINE_HOURS = 168
ANOMALY_SCORE_THRESHOLD = 3

# An HLL sketch of source IPs takes at most 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of lag quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
LATE_SECONDS = 60


def score_volume_anomalies(raw_events: DataFrame) -> DataFrame:
    """Compute the z-score of each feed's hourly volume against the preceding week.

    Hours without events count as 0. Variance is computed from exact sums, so a constant baseline
    has exactly zero variance.
    """
    hour_start = window_start("event_time", HOUR).alias("hour_start")
    valid_events = raw_events.filter(
        F.col("source_type").isNotNull() & F.col("event_time").isNotNull()
    )
    week_window = (
        Window.partitionBy("source_type")
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-BASELINE_HOURS * 3600, -1)
    )
    count = F.col("event_count").cast("decimal(18,0)")
    total = F.zeroifnull("total")
    sum_squares = F.zeroifnull("squares")
    baseline = {
        "baseline_mean": total.cast("double") / BASELINE_HOURS,
        "baseline_stddev": F.sqrt(sum_squares * BASELINE_HOURS - total * total)
        / BASELINE_HOURS,
    }
    z_score = F.try_divide(
        F.col("event_count") - F.col("baseline_mean"), "baseline_stddev"
    )
    return (
        deduplicate_events(valid_events, "source_type", hour_start)
        .groupBy("source_type", "hour_start")
        .agg(F.count("*").alias("event_count"))
        .withColumns(
            {
                "total": F.sum(count).over(week_window),
                "squares": F.sum(count * count).over(week_window),
            }
        )
        .withColumns(baseline)
        .drop("total", "squares")
        .withColumn("score", z_score)
        .withColumn(
            "anomalous",
            (F.round("score", 6) > ANOMALY_SCORE_THRESHOLD).eqNullSafe(True),
        )
    )


def _source_sketch() -> Column:
    # Hash the address first, because the sketch would skip empty strings.
    source_hash = F.when(F.col("source_ip").isNotNull(), F.xxhash64("source_ip"))
    return F.hll_sketch_agg(source_hash, SKETCH_BITS)


def _event_date() -> Column:
    return F.to_date("event_time").alias("event_date")


def estimate_unique_sources(raw_events: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sources per day, feed and event type."""
    return (
        raw_events.filter(F.col("event_time").isNotNull())
        .groupBy(_event_date(), "source_type", "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(_source_sketch()).alias("unique_sources"),
        )
    )


def sketch_sources(raw_events: DataFrame) -> DataFrame:
    """Build one mergeable HLL sketch of source IPs per day and country."""
    grouped = filter_with_time_and_source(raw_events).groupBy(_event_date(), "country")
    return grouped.agg(_source_sketch().alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by day and country; a source present in several still counts once."""
    return sketches.groupBy("event_date", "country").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_rolling_sources(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct sources per country from daily sketches."""
    country_window = Window.partitionBy("country").orderBy("day")

    def estimate_sources_since(day_offset: int) -> Column:
        merged_sketch = F.hll_union_agg("sketch").over(
            country_window.rangeBetween(day_offset, 0)
        )
        return F.hll_sketch_estimate(merged_sketch)

    return sketches.withColumn("day", F.unix_date("event_date")).select(
        "event_date",
        "country",
        F.hll_sketch_estimate("sketch").alias("day_sources"),
        estimate_sources_since(-6).alias("week_sources"),
        estimate_sources_since(Window.unboundedPreceding).alias("total_sources"),
    )


def lag_percentiles(raw_events: DataFrame) -> DataFrame:
    """Compute total and late row counts and ingestion lag percentiles per ingest date and feed."""
    lag = seconds_between("event_time", "ingested_at")
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        lag, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        raw_events.filter(F.col("event_time").isNotNull())
        .groupBy(F.to_date("ingested_at").alias("ingest_date"), "source_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag > LATE_SECONDS).alias("late_rows"),
            *[
                quantiles[index].alias(f"lag_p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    raw_events: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find sources with at least ``min_share`` of a day's rows, using a frequent-items sketch.

    The count error is below half of ``tolerance``, which is also a fraction of the day's rows. As a
    result, no qualifying source is missed and none below ``min_share - tolerance`` is returned.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("The tolerance must be positive and below the share")
    # The sketch's error is at most 3.5 / map_size of the rows, and its load factor is 0.75.
    map_size = 2 ** ceil(log2(3.5 / (tolerance / 2)))
    top_k = ceil(1 / (min_share - tolerance))
    frequent_items = F.expr(f"approx_top_k(source_ip, {top_k}, {map_size * 3 // 4})")
    return (
        filter_with_time_and_source(raw_events)
        .groupBy(_event_date())
        .agg(F.count("*").alias("day_rows"), frequent_items.alias("frequent"))
        .select(
            "event_date",
            "day_rows",
            F.inline("frequent").alias("source_ip", "estimated_rows"),
        )
        .filter(
            F.col("estimated_rows") >= F.col("day_rows") * (min_share - tolerance / 2)
        )
        .select("event_date", "source_ip", "day_rows", "estimated_rows")
    )
