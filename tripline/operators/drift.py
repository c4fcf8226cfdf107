"""Schema drift detection: compare the fields in an index's documents with its template."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import as_list, is_present
from tripline.operators.conform import SIEM, TEMPLATES
from tripline.operators.indexing import index_name
from tripline.operators.joins import prepare_lookup_side
from tripline.operators.messages import documents
from tripline.operators.parsing import Fields
from tripline.session import materialize

# The only nested fields declared by any template.
INDICATOR_PATHS = ("indicators.type", "indicators.value", "indicators.confidence")


def compute_field_drift(messages: DataFrame) -> DataFrame:
    """Compute the document count and first-seen time per index, field path and JSON type.

    ``messages`` must not contain redeliveries. Only aggregated counts are shuffled.
    """
    # A sentinel entry with a null path counts the document itself, giving per-index totals.
    sentinel = F.array(_field_type_struct(F.lit(None), F.lit(None)))
    field_types = F.inline(F.concat(sentinel, value_types(F.col("text"))))
    counts = materialize(
        documents(messages, topics.RAW, Fields())
        .select("topic", index_name().alias("index_name"), "appended_at", field_types)
        .groupBy("topic", "index_name", "field_path", "value_type")
        .agg(
            F.count("*").alias("document_count"),
            F.min("appended_at").alias("first_seen"),
        )
    )
    totals = counts.filter("field_path IS NULL").selectExpr(
        "index_name", "document_count AS total"
    )
    template_matches = [
        F.col("topic").isin(*template.topics)
        & F.col("field_path").isin(
            *template.types, *INDICATOR_PATHS * (template is SIEM)
        )
        for template in TEMPLATES
    ]
    path_window = Window.partitionBy("index_name", "field_path")
    return (
        counts.filter("field_path IS NOT NULL")
        .join(prepare_lookup_side(totals), "index_name")
        .select(
            "index_name",
            "field_path",
            "value_type",
            "document_count",
            (F.col("document_count") / F.col("total")).alias("share"),
            "first_seen",
            F.greatest(*template_matches).alias("in_template"),
            (F.count_if(F.col("value_type") != "null").over(path_window) > 1).alias(
                "mixed_types"
            ),
        )
    )


def value_types(text: Column) -> Column:
    """Return the distinct ``(field_path, value_type)`` pairs in a JSON object, at any depth.

    Array elements are reported under the array's path. The object is traversed breadth-first,
    using the number of opening brackets as an upper bound on its depth.
    """

    def build_node(path: Column, value: Column) -> Column:
        members = value.try_cast("map<string,variant>")
        elements = as_list(value)
        variant_schema = F.schema_of_variant(value)
        value_type = (
            F.when(~is_present(value), "null")
            .when(variant_schema == "STRING", "string")
            .when(variant_schema == "BOOLEAN", "boolean")
            .when(variant_schema.startswith("OBJECT"), "object")
            .when(~variant_schema.startswith("ARRAY"), "number")
        )
        child_columns = (
            F.map_entries(members).alias("members"),
            elements.alias("elements"),
        )
        entry = F.concat(value_type, F.lit(" "), path)
        return F.struct(path.alias("path"), entry.alias("entry"), *child_columns)

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        return F.coalesce(
            F.transform(
                parent["members"],
                lambda member: build_node(
                    F.concat_ws(".", path, member["key"]), member["value"]
                ),
            ),
            F.transform(parent["elements"], lambda element: build_node(path, element)),
            F.array(),
        )

    def build_state(level: Column, entries: Column) -> Column:
        return F.struct(level.alias("level"), entries.alias("found"))

    def visit_level(acc: Column, _: Column) -> Column:
        entries = F.concat(acc["found"], acc["level"]["entry"])
        next_state = build_state(
            F.flatten(F.transform(acc["level"], get_children)), entries
        )
        return F.when(F.size(acc["level"]) > 0, next_state).otherwise(acc)

    root = F.array(build_node(F.lit(None).cast("string"), F.try_parse_json(text)))
    levels = F.sequence(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]")))
    entries = F.aggregate(
        levels, build_state(root, F.array().cast("array<string>")), visit_level
    )["found"]
    # Entries stay encoded as strings until here so that array_distinct runs in linear time.
    pairs = F.transform(
        F.array_compact(F.array_distinct(entries)), lambda x: F.split(x, " ", 2)
    )
    return F.transform(pairs, lambda pair: _field_type_struct(pair[1], pair[0]))


def _field_type_struct(path: Column, value_type: Column) -> Column:
    return F.struct(path.alias("field_path"), value_type.alias("value_type"))
