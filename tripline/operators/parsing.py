"""Parse a string column once per row into JSON fields or regex capture groups."""

import re
import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.json_fields import NUMBER, is_nested

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
# Marks positions in strings during parsing. It is random and never persisted or exposed, so no
# input can contain it, accidentally or maliciously.
_SENTINEL = f"_{secrets.token_hex(12)}"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Matches the start of a number that is not a plain integer.
_FRACTIONAL = r"(?:-0|-?\d++[.eE]|-?\d{39})"
# Matches numbers that are reformatted even as variants: -0, 1.50, 1e3, or more than 38 digits.
_REFORMATTED_NUMBER = (
    r"(?=[\d-])(?:-0|[\d-]++\.\d++(?<=0)|[\d.-]++[eE][\d+-]++|[\d.-]{39,}+)\s*+[,}]"
)


@dataclass(frozen=True)
class Fields:
    """The fields to extract from a JSON object.

    ``texts`` yield strings, and numbers or booleans as originally written; anything else is null.
    ``verbatim`` fields are like ``texts``, but keep arrays and objects as JSON so that they fail
    downstream validation.
    ``variants`` are more expensive, but distinguish an explicit null from a missing field and keep
    their JSON type, except that a fractional number may become a string to preserve its format.
    ``exact`` fields are variants whose top-level value is never converted to a string.
    """

    texts: Sequence[str] = ()
    verbatim: Sequence[str] = ()
    variants: Sequence[str] = ()
    exact: Sequence[str] = ()


def with_json_object(
    rows: DataFrame, name: str, text: Column, fields: Fields
) -> DataFrame:
    """Parse ``fields`` into the struct column ``name``; null unless ``text`` is a single JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel, which is only reached if there is no trailing content.
    """
    columns = [f"`{field}` string" for field in (*fields.texts, *fields.verbatim)]
    columns += [f"`{field}` variant" for field in (*fields.variants, *fields.exact)]
    schema = f"{_SENTINEL} array<struct<{', '.join([*columns, f'{_SENTINEL} boolean'])}>>, _error string"
    normalized = F.when(
        _needs_rewrite(text, fields), _rewrite_json(text, fields)
    ).otherwise(text)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), normalized, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )

    def unwrap_object(parsed: Column) -> Column:
        items = parsed[_SENTINEL]
        item = F.get(parsed[_SENTINEL], 0)
        is_valid = (
            parsed["_error"].isNull()
            & (F.size(items) == 2)
            & F.get(items, 1)[_SENTINEL]
        )
        without_sentinel = item.dropFields(_SENTINEL) if columns else F.struct()
        return F.when(is_valid & item.isNotNull(), without_sentinel)

    return rows.withColumn(
        name, _evaluate_once(F.from_json(wrapped, schema, _STRICT_JSON), unwrap_object)
    )


def quote_fractions(text: Column) -> Column:
    """Quote fractional field values in a JSON object to preserve their original format."""
    number = rf"(?={_FRACTIONAL}){NUMBER}(?=\s*+[,}}])"
    prefix = rf'(?:[^":]++|{_STRING}|:(?!\s*+{number}))*+:\s*+'
    return F.regexp_replace(text, rf"\G({prefix})({number})", '$1"$2"')


def _needs_rewrite(text: Column, fields: Fields) -> Column:
    """Detect the rare documents that need ``_rewrite_json`` with a single cheap regex search.

    These contain a number that parsing would reformat, or an array, object or fractional number in
    a text field. Keys that are escaped or separated from their colon count as possible text fields.
    """
    names = "|".join(map(re.escape, fields.texts))
    after_text_field = rf'(?:(?<="(?:{names})":)|(?<!"\w{{1,40}}":))'
    before_nested_or_fractional = rf"(?=\s*+(?:[\[{{]|{_FRACTIONAL}))"
    return text.rlike(
        rf':(?<=["\s]:)(?:\s*+{_REFORMATTED_NUMBER}|{before_nested_or_fractional}{after_text_field})'
    )


def _rewrite_json(text: Column, fields: Fields) -> Column:
    """Rewrite a JSON object so that it parses accurately; null if ``text`` is not a JSON object.

    Fractional numbers are quoted so that ``22.0`` is not read as ``22``. Arrays and objects in
    text fields are set to null, as they would be indistinguishable from strings.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))

    def rewrite_value(key: Column, value: Column) -> Column:
        replacement = F.when(key.isin(list(fields.texts)) & is_nested(value), None)
        for name in fields.exact:
            replacement = replacement.when(
                key == name, F.try_variant_get(wrapped, f"$[0].{name}", "variant")
            )
        return replacement.otherwise(value)

    members = F.from_json(quote_fractions(text), "map<string,variant>")
    is_valid = F.try_variant_get(wrapped, "$[1]", "string") == _SENTINEL
    return F.when(is_valid, F.to_json(F.transform_values(members, rewrite_value)))


def with_groups(
    rows: DataFrame,
    name: str,
    text: Column,
    pattern: str,
    groups: Sequence[str],
    search: bool = False,
) -> DataFrame:
    """Add the capture groups of a single regex match as the struct ``name``; null if no match.

    The match is anchored at the start of the text, unless ``search`` is set, which finds the
    leftmost match. A dot matches any character except a line feed.
    """
    search_prefix = "(?s:.*?)" if search else ""
    # Join the groups into one delimited string. An extra group captures the last matched
    # character to signal that the pattern matched.
    joined = F.regexp_replace(
        text,
        rf"(?d)\A(?:{search_prefix}(?:{pattern})(?<=((?s:.))))?(?s:.*)",
        _SENTINEL.join(f"${index + 1}" for index in range(len(groups) + 1)),
    )

    def to_struct(parts: Column) -> Column:
        fields = [parts[index].alias(group) for index, group in enumerate(groups)]
        return F.when(parts[len(groups)] != "", F.struct(*fields))

    return rows.withColumn(name, _evaluate_once(F.split(joined, _SENTINEL), to_struct))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Wrap ``func(value)`` in a single-row generator so that ``value`` is evaluated only once.

    Spark inlines a regular column's expression into every filter that references it, which would
    repeat the parsing many times. Generators are never inlined.
    """
    return F.explode_outer(F.transform(F.array(value), func))
