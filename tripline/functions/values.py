"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.coalesce(*[F.when(key == k, F.lit(v)) for k, v in mapping.items()])


def array_or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate distinct non-null values into an array in ascending order."""
    return F.sort_array(F.collect_set(value))


def collect_sorted_union(items: Column | str) -> Column:
    """Aggregate a small number of arrays into their distinct elements in ascending order."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(items))))
