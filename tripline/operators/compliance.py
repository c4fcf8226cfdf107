"""Monthly compliance checks for logging, review, inventory and retention controls."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.network import is_ip_address
from tripline.functions.severity import is_severe
from tripline.functions.times import HOUR, month_of
from tripline.functions.values import map_lookup
from tripline.operators.events import deduplicate_events
from tripline.operators.graph import get_first_submissions
from tripline.operators.joins import prepare_lookup_side, union_by_name
from tripline.operators.points import retention_cutoffs

# Minimum fraction of checked records that must pass each control.
TARGETS = {
    "clock_integrity": 0.99,
    "timely_logging": 0.95,
    "source_attribution": 0.95,
    "severe_event_review": 0.90,
    "inventory_coverage": 0.95,
    "asset_record_complete": 0.98,
    "retention_respected": 1.0,
}

MAX_CLOCK_LEAD = timedelta(minutes=5)
MAX_CLOCK_LAG = timedelta(days=30)
MAX_LOGGING_DELAY = HOUR


def assess_controls(
    raw_events: DataFrame,
    writes: DataFrame,
    submissions: DataFrame,
    as_of: datetime,
    targets: Mapping[str, float] = TARGETS,
) -> DataFrame:
    """Report checked records, exceptions and pass/fail status per month, control and subject.

    Events are grouped by ingestion month and feed, and writes by write month and tier. Assets are
    grouped by criticality and assigned to the month of the instant just before ``as_of``. Records
    that arrived at or after ``as_of`` are excluded.
    """
    prior_submissions = submissions.filter(F.col("seen_at") < as_of)
    assets = get_first_submissions(
        prior_submissions, "Asset", "hostname", "address", "criticality"
    )
    control_counts = union_by_name(
        _assess_event_controls(raw_events.filter(F.col("ingested_at") < as_of), assets),
        _assess_asset_controls(assets, as_of - timedelta.resolution),
        _assess_retention_controls(writes.filter(F.col("written_at") < as_of), as_of),
    )
    return control_counts.withColumns(
        {
            "compliance": (F.col("checked") - F.col("exceptions")) / F.col("checked"),
            "target": map_lookup(F.col("control"), targets),
        }
    ).withColumn("passed", F.col("compliance") >= F.col("target"))


def _assess_event_controls(raw_events: DataFrame, assets: DataFrame) -> DataFrame:
    inventory = assets.select(
        F.col("address").alias("destination_ip"), F.lit(True).alias("known")
    )
    event_time = F.col("event_time")
    ingested_at = F.col("ingested_at")
    has_valid_time = event_time.between(
        ingested_at - MAX_CLOCK_LAG, ingested_at + MAX_CLOCK_LEAD
    )
    checks = {
        "clock_integrity": has_valid_time.eqNullSafe(True),
        "timely_logging": F.when(
            has_valid_time, ingested_at <= event_time + MAX_LOGGING_DELAY
        ),
        "source_attribution": is_ip_address(F.col("source_ip")).eqNullSafe(True),
        "severe_event_review": F.when(
            is_severe(F.col("severity")), F.col("verdict").isNotNull()
        ),
        "inventory_coverage": F.when(
            F.col("destination_ip").isNotNull(), F.col("known").isNotNull()
        ),
    }
    events = deduplicate_events(
        raw_events.join(
            prepare_lookup_side(inventory.distinct()), "destination_ip", "left"
        ),
        F.to_date(ingested_at).alias("arrived"),
        "source_type",
        *[check.alias(name) for name, check in checks.items()],
    )
    return _count_control_outcomes(
        events, F.col("arrived"), "source_type", {name: F.col(name) for name in checks}
    )


def _assess_asset_controls(assets: DataFrame, as_of: datetime) -> DataFrame:
    is_complete = (
        (F.col("hostname") != "")
        & is_ip_address(F.col("address"))
        & (F.col("criticality") != "")
    )
    checks = {"asset_record_complete": is_complete.eqNullSafe(True)}
    return _count_control_outcomes(assets, F.lit(as_of), "criticality", checks)


def _assess_retention_controls(writes: DataFrame, as_of: datetime) -> DataFrame:
    within_retention = F.col("point_time") >= map_lookup(
        F.col("tier"), retention_cutoffs(as_of)
    )
    return _count_control_outcomes(
        writes, F.col("written_at"), "tier", {"retention_respected": within_retention}
    )


def _count_control_outcomes(
    df: DataFrame, time_col: Column, subject_col: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Count checked and failed rows per control. A null check result means not applicable."""
    counts = [
        F.struct(
            F.lit(control).alias("control"),
            F.count(check).alias("checked"),
            F.count_if(~check).alias("exceptions"),
        )
        for control, check in checks.items()
    ]
    return (
        df.groupBy(
            F.trunc(time_col, "month").alias("month"),
            F.col(subject_col).alias("subject"),
        )
        .agg(F.array(*counts).alias("counts"))
        .select(month_of("month").alias("month"), "subject", F.inline("counts"))
        .filter(F.col("checked") > 0)
    )
