"""Cast and validate raw documents against the schema template of their topic family."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import (
    as_address,
    as_int,
    as_long,
    as_number,
    is_present,
    get_field_text,
    coerce_to_list,
)
from tripline.functions.times import iso_time
from tripline.operators.messages import MESSAGE_ID, documents, field
from tripline.operators.parsing import Fields
from tripline.operators.siem import parse_assets, parse_indicators


@dataclass(frozen=True)
class ConvertedField:
    """A field's output columns and an optional condition that marks the document as invalid."""

    columns: Mapping[str, Column]
    fails: Column | None = None


@dataclass(frozen=True)
class FieldType:
    """A field's ``Fields`` parsing mode and the function that converts it to typed columns."""

    parsed_as: Literal["texts", "verbatim", "variants", "exact"]
    convert: Callable[[str], ConvertedField]


def _validated_type(
    cast_fn: Callable[[Column], Column], output_col: str | None = None
) -> FieldType:
    def convert(name: str) -> ConvertedField:
        value = cast_fn(field(name))
        return ConvertedField(
            {output_col or name: value}, fails=field(name).isNotNull() & value.isNull()
        )

    return FieldType("verbatim", convert)


def _convert_required_int(name: str) -> ConvertedField:
    value = as_int(field(name))
    return ConvertedField({name: value}, fails=value.isNull())


def _convert_location(name: str) -> ConvertedField:
    latitude = as_number(get_field_text(field(name), "latitude"))
    longitude = as_number(get_field_text(field(name), "longitude"))
    is_valid = ((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)).eqNullSafe(True)
    return ConvertedField(
        {
            "latitude": F.when(is_valid, latitude),
            "longitude": F.when(is_valid, longitude),
        },
        fails=is_present(field(name)) & ~is_valid,
    )


def _convert_indicators(name: str) -> ConvertedField:
    def has_invalid_confidence(indicator: Column) -> Column:
        confidence = get_field_text(indicator, "confidence")
        return confidence.isNotNull() & as_number(confidence).isNull()

    return ConvertedField(
        {name: parse_indicators(field(name))},
        fails=F.exists(coerce_to_list(field(name)), has_invalid_confidence),
    )


TEXT = FieldType("texts", lambda name: ConvertedField({name: field(name)}))
TIME = _validated_type(iso_time, "event_time")
ADDRESS = _validated_type(as_address)
INT = _validated_type(as_int)
REQUIRED_INT = FieldType("verbatim", _convert_required_int)
LONG = _validated_type(as_long)
NUMBER = _validated_type(as_number)
LOCATION = FieldType("variants", _convert_location)
ASSETS = FieldType(
    "exact", lambda name: ConvertedField({name: parse_assets(field(name))})
)
INDICATORS = FieldType("variants", _convert_indicators)


@dataclass(frozen=True)
class Template:
    """Schema for a topic family: its topics and its field types, in validation order."""

    topics: tuple[str, ...]
    types: Mapping[str, FieldType]


HONEYPOT = Template(
    topics.HONEYPOT,
    {
        "timestamp": TIME,
        "source_ip": ADDRESS,
        "destination_ip": ADDRESS,
        "source_port": INT,
        "destination_port": INT,
        "protocol": TEXT,
        "honeypot_type": TEXT,
        "attack_type": TEXT,
        "severity": TEXT,
        "raw_log": TEXT,
        "geolocation": LOCATION,
    },
)
FIREWALL = Template(
    topics.FIREWALL,
    {
        "timestamp": TIME,
        "firewall_vendor": TEXT,
        "action": TEXT,
        "source_ip": ADDRESS,
        "destination_ip": ADDRESS,
        "source_port": INT,
        "destination_port": INT,
        "protocol": TEXT,
        "bytes_sent": LONG,
        "bytes_received": LONG,
        "rule_name": TEXT,
        "threat_category": TEXT,
    },
)
SIEM = Template(
    topics.SIEM,
    {
        "timestamp": TIME,
        "siem_vendor": TEXT,
        "event_type": TEXT,
        "severity": TEXT,
        "confidence": NUMBER,
        "correlation_id": TEXT,
        "assets_affected": ASSETS,
        "indicators": INDICATORS,
    },
)
TEMPLATES = (HONEYPOT, FIREWALL, SIEM)

# Events parsed from datagrams always include both ports, so a null port means it overflowed.
PARSED_FIREWALL = Template(
    (topics.PALOALTO,),
    {**FIREWALL.types, "source_port": REQUIRED_INT, "destination_port": REQUIRED_INT},
)


def _merge_field_types(templates: Sequence[Template]) -> dict[str, FieldType]:
    """Merge all templates' fields. Shared fields must have the same type and order in each."""
    return {
        name: field_type
        for template in templates
        for name, field_type in template.types.items()
    }


def template_fields(templates: Sequence[Template], *extra_variants: str) -> Fields:
    """Return the fields to parse for ``typed_columns``, plus any extra variant fields."""
    names_by_mode = {"variants": list(extra_variants)}
    for name, field_type in _merge_field_types(templates).items():
        names_by_mode.setdefault(field_type.parsed_as, []).append(name)
    return Fields(**names_by_mode)


def typed_columns(templates: Sequence[Template]) -> list[Column]:
    """Return the typed columns of ``doc``, followed by ``bad_field``, the first invalid field.

    Missing or null fields are valid unless required, and text fields accept any value. Fields
    that are not in the document's own template are null.
    """
    columns, failures = [], []
    for name, field_type in _merge_field_types(templates).items():
        converted = field_type.convert(name)
        matching_templates = [
            template for template in templates if name in template.types
        ]
        in_schema = F.lit(True)
        if len(matching_templates) < len(templates):
            in_schema = F.col("topic").isin(
                [topic for template in matching_templates for topic in template.topics]
            )
        columns += [
            F.when(in_schema, value).alias(column)
            for column, value in converted.columns.items()
        ]
        if converted.fails is not None:
            failures.append(F.when(in_schema & converted.fails, name))
    return [*columns, F.coalesce(*failures).alias("bad_field")]


def conform(messages: DataFrame, template: Template) -> DataFrame:
    """Return one typed row per document delivered on the template's topics.

    Redeliveries produce identical rows, so jobs deduplicate after selecting the columns they need.
    """
    parsed = documents(messages, template.topics, template_fields([template]))
    return parsed.select(*MESSAGE_ID, *typed_columns([template]))
