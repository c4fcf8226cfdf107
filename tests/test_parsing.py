"""Tests for JSON and regex parsing. The malformed documents are synthetic."""

import json
import random

from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, records
from tripline.functions.json_fields import as_boolean, as_text, get_field, with_fields
from tripline.operators.parsing import Fields, with_groups, with_json_object

JSON_VALUES = [
    *(
        "1",
        "-0",
        "22.0",
        "1.50",
        "1e3",
        "0.00000001",
        "12345678.5",
        "1" * 45,
        "true",
        "null",
    ),
    *('""', '"x"', r'"é\"\\"', '"{}"', '":1.50,"', r'"{\"a\":[1.0]}"'),
    *("[]", '[1.0, "x"]', "{}", '{"a": 2.50}', '{"b": 1, "b": 2}'),
    *("01", "01.50", "1.", "NaN", "'x'", "tru", "[tru]", '"\t"', "[1,]", ""),
]
# Field names a parser might use internally, and suffixes that mimic how it might wrap its input.
INTERNAL_FIELD_NAMES = ['"_end"', '"_error"', '"_items"', '"_corrupt_record"', '"doc"']
INJECTION_SUFFIXES = [
    *(
        ',{"_end":true}]} junk',
        ',{"_end":true}]}',
        ',"_end"] junk',
        "]}",
        ",{}]} junk",
        ",null",
    ),
    *('],"_items":[{}', '],"_error":null,"x":[{}', ',{}],"x":[{}', ',{"x":[1'),
]


def parse(spark, texts, fields):
    df = create_df(spark, "place int, text string", enumerate(texts))
    return with_json_object(df, "doc", F.col("text"), fields)


def collect_ordered(df, column):
    return [
        row["result"]
        for row in records(df.orderBy("place").select(column.alias("result")))
    ]


def parse_with_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    fields = {
        name: json.dumps(v) if isinstance(v, bool) else v for name, v in parsed.items()
    }
    return [
        fields[name] if isinstance(fields.get(name), str) else None for name in "ab"
    ]


def test_text_fields_match_python_json_parser(spark):
    rng = random.Random(1)

    def generate_document():
        names = [
            rng.choice(['"a"', r'"\u0061"']),
            '"b"',
            '"c"',
            rng.choice(INTERNAL_FIELD_NAMES),
        ]
        pairs = [
            name + rng.choice([":", ": ", " :\n"]) + rng.choice(JSON_VALUES)
            for name in rng.sample(names, rng.randrange(4))
        ]
        prefix = rng.choice(["", "", "", "", " \t", "[", "\ufeff"])
        suffix = rng.choice(
            ["", "", "", "", "", "\r\n", " x", "}", "]", ",{}", "{}", ",1]"]
        )
        suffix += rng.choice(INJECTION_SUFFIXES) if rng.random() < 0.15 else ""
        return prefix + "{" + ", ".join(pairs) + "}" + suffix

    texts = [generate_document() for _ in range(4000)] + [
        "",
        " ",
        "null",
        "3",
        '"x"',
        "[{}]",
        '{"a":',
    ]
    projection = F.when(F.col("doc").isNotNull(), F.array("doc.a", "doc.b"))
    for text, result in zip(
        texts, collect_ordered(parse(spark, texts, Fields(["a", "b"])), projection)
    ):
        assert result == parse_with_python(text), text


def test_variants_distinguish_missing_from_null_and_preserve_types(spark):
    texts = [
        "{}",
        '{"v": null}',
        '{"v": true}',
        '{"v": "true"}',
        '{"v": 22.0}',
        '{"v": {"x": 1.10}}',
    ]
    value = F.col("doc.v")
    projection = F.struct(
        value.isNull(),
        as_boolean(value),
        as_text(value),
        as_text(get_field(value, "x")),
    )
    assert [
        [*row.values()]
        for row in collect_ordered(
            parse(spark, texts, Fields(variants=["v"])), projection
        )
    ] == [
        [True, None, None, None],
        [False, None, None, None],
        [False, True, "true", None],
        [False, None, "true", None],
        [False, None, "22.0", None],
        [False, None, None, "1.10"],
    ]


def test_verbatim_fields_preserve_arrays_for_validation(spark):
    parsed_df = parse(
        spark, ['{"p": [22], "t": [22]}'], Fields(texts=["t"], verbatim=["p"])
    )
    assert collect_ordered(parsed_df, F.array("doc.p", "doc.t")) == [["[22]", None]]


def test_filters_do_not_duplicate_json_parsing(spark):
    parsed_df = parse(spark, ["{}"], Fields(["a", "b"]))
    filtered_df = parsed_df.filter("doc.a = 'x' AND doc.b != 'y'").select(
        "doc.a", "doc.b"
    )
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_with_fields_overwrites_target_field_and_preserves_others(spark):
    texts = [
        " { } ",
        '{"a": {"b": 1.5}}\n',
        '{"tag": [1], "a": null}',
        '{"tag": null}',
        "[]",
    ]
    parsed_df = parse(spark, texts, Fields(variants=["tag"])).withColumn(
        "tag", F.lit("new}")
    )
    *object_results, non_object_result = collect_ordered(
        parsed_df, with_fields(F.col("text"), F.col("doc"), ["tag"])
    )
    assert [json.loads(text, object_pairs_hook=sorted) for text in object_results] == [
        [("tag", "new}")],
        [("a", [("b", 1.5)]), ("tag", "new}")],
        [("a", None), ("tag", "new}")],
        [("tag", "new}")],
    ]
    assert non_object_result is None


def test_capture_groups_use_anchored_or_leftmost_match(spark):
    texts = ["a=1\r2\nb=3", "> a=", "nothing", "", None]
    df = create_df(spark, "place int, text string", enumerate(texts))
    expected_first = {"key": "a", "rest": "1\r2"}
    for search, expected_second in ((False, None), (True, {"key": "a", "rest": ""})):
        result_df = with_groups(
            df, "found", F.col("text"), r"(\w)=(.*)", ["key", "rest"], search
        )
        assert collect_ordered(result_df, F.col("found")) == [
            expected_first,
            expected_second,
            None,
            None,
            None,
        ]
