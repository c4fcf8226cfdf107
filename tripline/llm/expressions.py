"""Column expressions for locating and extracting many spans of a string within the JVM.

Appending to an array copies it, and taking a substring scans the string from the start. Both
operations are therefore chunked to avoid quadratic time on strings with very many spans.
"""

import json
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_CHUNK_SIZE = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of the given SQL type from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array, including the initial zero."""

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def append_chunk(acc: Column, chunk: Column) -> Column:
        chunk_scan = F.aggregate(chunk, F.slice(acc, -1, 1), append_value)
        return F.concat(acc, F.slice(chunk_scan, 2, F.size(chunk)))

    return F.aggregate(let(values, _chunk_array), F.array(F.lit(0)), append_chunk)


def match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the ``start``, ``end`` and ``match`` of each leftmost non-overlapping regex match.

    Offsets are zero-based and measured by ``length_fn``, which counts code points by default.
    The pattern must not match the empty string.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length_fn(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        ends = F.slice(prefix_scan(deltas, add), 2, F.size(matches))
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each (``start``, ``end``) span in an ascending array of spans."""

    def slice_text(source: Column, start: Column, end: Column) -> Column:
        return F.substr(source, start + 1, end - start)

    def extract_chunk(chunk: Column) -> Column:
        offset = chunk[0].start
        return let(
            slice_text(text, offset, F.element_at(chunk, -1).end),
            lambda chunk_text: F.transform(
                chunk,
                lambda span: slice_text(
                    chunk_text, span.start - offset, span.end - offset
                ),
            ),
        )

    return F.flatten(F.transform(let(spans, _chunk_array), extract_chunk))


def _chunk_array(values: Column) -> Column:
    """Split an array of n elements into chunks of size ``max(sqrt(n), _MIN_CHUNK_SIZE)``."""
    size = F.greatest(F.sqrt(F.size(values)).cast("int"), F.lit(_MIN_CHUNK_SIZE))
    starts = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), size))
    return F.transform(
        starts.otherwise(F.array()), lambda start: F.slice(values, start, size)
    )
