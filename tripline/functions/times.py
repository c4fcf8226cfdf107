"""Functions for parsing log timestamps and bucketing them into epoch-aligned windows."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.text import matches_fully

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIME = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_CLOCK}(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?"


def utc(*parts: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*parts, tzinfo=timezone.utc)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    if isinstance(value, datetime):
        value -= EPOCH
    return value // timedelta(microseconds=1)


def floor_to(number: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def ceil_to(number: Column, step: int) -> Column:
    """Round up to the nearest multiple of ``step``."""
    return number + F.pmod(-number, F.lit(step))


def window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the half-open, epoch-aligned window containing the timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), to_micros(duration)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def month_of(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.date_format(timestamp, "yyyy-MM")


def iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fraction and UTC offset; null if invalid."""
    return F.when(matches_fully(text, _ISO_TIME), text.try_cast("timestamp"))


def micros_to_timestamp(microseconds: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null outside the years 1 to 9999."""
    lower = to_micros(utc(1, 1, 1))
    upper = to_micros(utc(9999, 12, 31, 23, 59, 59, 999_999))
    return F.when(microseconds.between(lower, upper), F.timestamp_micros(microseconds))


def parse_syslog_timestamp(text: Column, received_at: Column) -> Column:
    """Parse a timestamp like ``Jan  5 01:02:03``, returning null if it is invalid.

    The year is inferred to put the result closest to ``received_at``, so a December log line
    received in January gets the previous year.
    """
    month = F.array_position(F.lit(list(_MONTHS)), F.lower(F.substring(text, 1, 3)))
    day = text.substr(F.lit(4), F.length(text) - 11).try_cast("int")
    hour, minute, second = (
        F.substring(text, pos, 2).try_cast("int") for pos in (-8, -5, -2)
    )
    second = F.when(second < 60, second)

    def build_candidate(year_offset: int) -> Column:
        year = F.year(received_at) + year_offset
        ts = F.try_make_timestamp(year, month.cast("int"), day, hour, minute, second)
        distance = F.abs(F.unix_micros(ts) - F.unix_micros(received_at))
        return F.struct(
            F.coalesce(distance, F.lit(2**63 - 1)).alias("away"), ts.alias("time")
        )

    return F.least(build_candidate(-1), build_candidate(0), build_candidate(1))["time"]
