"""Column functions for decoding, trimming and matching log text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "\ufffd"


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(text, F.lit(" \t\r\n"))


def decode_strict(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def decode_lossy(data: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD, so any U+FFFD already in the input is escaped first.
    """
    text = data.cast("string")
    escaped = _replace(text, ("%", "%p"), (_REPLACEMENT_CHARACTER, "%r"))
    repaired = _replace(
        F.make_valid_utf8(escaped),
        (_REPLACEMENT_CHARACTER, ""),
        ("%r", _REPLACEMENT_CHARACTER),
        ("%p", "%"),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def _replace(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a pattern that uses ``*`` as a wildcard."""
    escaped = pattern.replace("\\", r"\\").replace("%", r"\%").replace("_", r"\_")
    return text.like(escaped.replace("*", "%"))


def format_nullable(text: Column) -> Column:
    """Format a string for use in keys and descriptions, rendering null as ``None``."""
    return F.coalesce(text, F.lit("None"))


def join_with_commas(items: Column) -> Column:
    """Join array elements with commas, returning null for a null or empty array."""
    return F.when(F.size(items) > 0, F.array_join(items, ","))
