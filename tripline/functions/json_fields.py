"""Column expressions for casting untrusted JSON fields and serializing JSON for downstream use.

Invalid values return null instead of failing the task.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.network import is_ip_address
from tripline.functions.text import matches_fully, trim_whitespace
from tripline.functions.values import finite

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

INTEGER = r"-?(?:0|[1-9]\d*+)"
NUMBER = rf"{INTEGER}(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def may_contain_word(json_text: Column, word: str) -> Column:
    """Check whether the JSON may contain ``word``, as a cheap prefilter before parsing.

    Returns false only if no string in the JSON contains the word, ignoring case.
    The word must not contain quotes, slashes or control characters.
    """
    return F.lower(json_text).contains(word.lower()) | json_text.contains(r"\u")


def as_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer, rejecting fractions and exponents."""
    return F.when(matches_fully(text, INTEGER), text).try_cast("int")


def as_long(text: Column) -> Column:
    """Parse a string as a 64-bit integer, rejecting fractions and exponents."""
    return F.when(matches_fully(text, INTEGER), text).try_cast("bigint")


def as_number(text: Column) -> Column:
    """Parse a string as a finite double."""
    return finite(F.when(matches_fully(text, NUMBER), text).try_cast("double"))


def as_address(text: Column) -> Column:
    """Return the string if it is a valid IPv4 or IPv6 address, otherwise null."""
    return F.when(is_ip_address(text), text)


def get_field(value: Column, name: str) -> Column:
    """Extract a variant field, or return null if it is missing or the variant is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def get_field_text(value: Column, name: str) -> Column:
    """Extract a variant field as a string for later validation; arrays and objects become JSON."""
    return F.try_variant_get(value, f"$.{name}", "string")


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast("map<string,variant>").isNotNull()


def is_nested(value: Column) -> Column:
    """Check whether a variant is a JSON array or object."""
    return as_list(value).isNotNull() | is_object(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def as_list(value: Column) -> Column:
    """Cast a variant to an array of variants, or return null if it is not a JSON array."""
    return value.try_cast("array<variant>")


def coerce_to_list(value: Column) -> Column:
    """Cast a variant to an array, wrapping non-array values in a single-element array."""
    return F.coalesce(as_list(value), F.array(value))


def as_text(value: Column) -> Column:
    """Cast a scalar variant (string, number or boolean) to a string."""
    return F.when(~is_nested(value), value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Cast a JSON boolean variant to a boolean; strings such as ``"true"`` return null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def to_json(*fields: Column | str) -> Column:
    """Serialize columns to a JSON object with explicit nulls and microsecond timestamps."""
    return F.to_json(F.struct(*fields), WRITE_OPTIONS)


def with_fields(text: Column, parsed: Column, field_names: Sequence[str]) -> Column:
    """Add the named columns to the JSON object in ``text``, overwriting fields of the same name.

    ``parsed`` holds the object's existing values for ``field_names`` as variants. Only objects
    that contain one of these fields are reparsed; all others keep their original text.
    """
    other_fields = F.map_filter(
        F.from_json(text, "map<string,variant>"),
        lambda name, _: ~name.isin(*field_names),
    )
    has_conflict = F.coalesce(*[parsed[name] for name in field_names]).isNotNull()
    base_json = F.when(has_conflict, F.to_json(other_fields)).otherwise(text)
    suffix = trim_whitespace(F.substr(trim_whitespace(base_json), F.lit(2)))
    prefix = F.regexp_replace(to_json(*field_names), r"\}\z", "")
    separator = F.when(suffix.startswith("}"), "").otherwise(",")
    return F.when(parsed.isNotNull(), F.concat(prefix, separator, suffix))
