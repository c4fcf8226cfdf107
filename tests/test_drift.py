"""Tests for the schema drift report, compared with a pure Python reference implementation."""

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.support import append_input_file, assert_same_rows, message
from tripline import topics
from tripline.operators.conform import SIEM, TEMPLATES
from tripline.plans.documents import detect_schema_drift

EDGE_CASE_DOCUMENTS = [
    {},
    {
        "": {"": 1},
        "a b": [[], [[None, "1", {"x": [True, 1e300, 10**50]}]]],
        "Severity": [],
    },
    {"indicators": [{"type": "ip", "extra": {}}, 7], "geolocation": {"latitude": 1.5}},
    json.loads('{"deep":' * 60 + '"[{"' + "}" * 60),
]


def collect_path_types(value, path):
    if isinstance(value, list):
        return {pair for element in value for pair in collect_path_types(element, path)}
    json_types = {dict: "object", str: "string", bool: "boolean", type(None): "null"}
    fields = value.items() if isinstance(value, dict) else ()
    nested = {
        pair
        for name, child in fields
        for pair in collect_path_types(child, (*path, name))
    }
    return nested | (
        {(".".join(path), json_types.get(type(value), "number"))} if path else set()
    )


def parse_valid_documents(messages):
    for row in {
        (r["topic"], r["partition_no"], r["msg_offset"]): r for r in messages
    }.values():
        try:
            doc = json.loads((row["msg_value"] or b"").decode(), parse_constant=int)
        except ValueError:
            continue
        if isinstance(doc, dict) and row["topic"] in topics.RAW:
            yield row["topic"], row["appended_at"], doc


def test_counts_nested_field_types_once_per_document(spark, sample_dir, tmp_path):
    rows = pq.read_table(f"{sample_dir}/topic_messages.parquet").to_pylist()
    for topic in ("siem-splunk", "honeypot-tpot"):
        rows += [
            message(n, topic, doc, partition_no=99)
            for n, doc in enumerate(EDGE_CASE_DOCUMENTS)
        ] * 2
    append_input_file(tmp_path, "topic_messages", rows)

    doc_counts = Counter()
    arrival_times = defaultdict(list)
    field_types = defaultdict(set)
    for topic, appended_at, doc in parse_valid_documents(rows):
        index = f"{topic}-{appended_at:%Y.%m}"
        doc_counts[index] += 1
        for path, value_type in collect_path_types(doc, ()):
            arrival_times[topic, index, path, value_type].append(appended_at)
            field_types[index, path] |= {value_type} - {"null"}
    template_fields = {
        topic: set(template.types)
        for template in TEMPLATES
        for topic in template.topics
    }
    for topic in SIEM.topics:
        template_fields[topic] |= {
            "indicators.type",
            "indicators.value",
            "indicators.confidence",
        }
    expected = [
        {
            "index_name": index,
            "field_path": path,
            "value_type": value_type,
            "document_count": len(times),
            "share": len(times) / doc_counts[index],
            "first_seen": min(times),
            "in_template": path in template_fields[topic],
            "mixed_types": len(field_types[index, path]) > 1,
        }
        for (topic, index, path, value_type), times in arrival_times.items()
    ]
    assert_same_rows(detect_schema_drift(spark, str(tmp_path)), expected)
