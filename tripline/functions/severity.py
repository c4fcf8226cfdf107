"""Column functions for ranking severities and mapping them to threat levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from lowest to highest. Matching is case-insensitive but does not trim whitespace.
SEVERITIES = ("info", "low", "medium", "high", "critical")
SEVERE_LEVELS = ("high", "critical")


def severity_rank(severity: Column) -> Column:
    """Return the rank from 1 (info) to 5 (critical), 0 if unrecognized, or null for null input."""
    return F.array_position(F.lit(list(SEVERITIES)), F.lower(severity)).cast("int")


def severity_name(rank: Column) -> Column:
    """Return the lowercase severity name for a rank, or null if the rank is out of range."""
    return F.get(F.lit(list(SEVERITIES)), rank - 1)


def highest_severity(severity: Column) -> Column:
    """Aggregate to the highest severity in lowercase, or null if none is recognized."""
    return severity_name(F.max(severity_rank(severity)))


def is_severe(severity: Column) -> Column:
    """Check whether the severity is high or critical. Never returns null."""
    return F.coalesce(F.lower(severity).isin(*SEVERE_LEVELS), F.lit(False))


def threat_level(severity: Column) -> Column:
    """Map high and critical to ``high``, medium to ``medium`` and anything else to ``low``."""
    return (
        F.when(is_severe(severity), "high")
        .when(F.lower(severity) == "medium", "medium")
        .otherwise("low")
    )
