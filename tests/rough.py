"""Generate a deliberately corrupted copy of the sample tables for testing.

The copy has many more nulls, tied timestamps, invalid numbers, edge-case strings, duplicates and
hot keys. Table constraints still hold: required columns are never null, and rows with the same
key are identical.
"""

import math
import random
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import append_input_file

# Table name -> (key columns, other non-nullable columns).
TABLE_CONSTRAINTS = {
    "log_lines": (["line_id"], ["feed", "received_at"]),
    "syslog_payloads": (["payload_id"], ["transport", "received_at"]),
    "topic_messages": (["topic", "partition_no", "msg_offset"], ["appended_at"]),
    "raw_events": (["event_id"], ["ingested_at"]),
    "measurement_points": (
        ["write_id"],
        ["tier", "measurement", "point_time", "written_at"],
    ),
    "metric_samples": ([], ["metric", "label_set", "sampled_at", "received_at"]),
    "host_snapshots": (["snapshot_id"], ["host_name", "taken_at", "received_at"]),
    "graph_nodes": (["submission_id"], ["node_label", "seen_at"]),
    "graph_edges": (["edge_id"], ["src_label", "rel", "dst_label", "seen_at"]),
    "geo_ranges": (["ip_start"], ["ip_end"]),
    "cidr_reputation": (["list_position"], []),
    "technique_map": ([], ["event_type"]),
}
TABLES_WITH_DUPLICATES = {
    "topic_messages",
    "raw_events",
    "metric_samples",
    "host_snapshots",
    "technique_map",
}
SKEWED_COLUMNS = {
    "source_ip",
    "destination_ip",
    "host_name",
    "dst_key",
    "line_text",
    "msg_value",
}
EDGE_CASE_TEXTS = ["", " ", "É", "😀", "a,b", "HIGH", "10.0.0.1", "a/b=c%20", "None"]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -5.0]


def write_corrupted_copy(sample_dir: str, data_dir: Path) -> None:
    """Write a corrupted copy of every sample table."""
    rng = random.Random(1)
    for table, (key_columns, required_columns) in TABLE_CONSTRAINTS.items():
        sample = pq.read_table(f"{sample_dir}/{table}.parquet")
        sample_rows = sample.to_pylist()
        hot_key_row = sample_rows[len(sample_rows) // 2]
        rows_by_key = {
            tuple(map(row.get, key_columns)) or i: row
            for i, row in enumerate(sample_rows)
        }
        rows = list(rows_by_key.values())
        for row in rows:
            for column in row:
                if column not in key_columns:
                    value = (
                        hot_key_row[column]
                        if column in SKEWED_COLUMNS and rng.random() < 0.2
                        else row[column]
                    )
                    row[column] = _corrupt_value(
                        value, rng, nullable=column not in required_columns
                    )
        if table in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        append_input_file(data_dir, table, pa.Table.from_pylist(rows, sample.schema))


def _corrupt_value(value: object, rng: random.Random, nullable: bool) -> object:
    draw = rng.random()
    if nullable and draw < 0.05:
        return None
    if isinstance(value, float) and draw < 0.1:
        return rng.choice(EDGE_CASE_NUMBERS)
    if isinstance(value, str) and draw < 0.08:
        return rng.choice(EDGE_CASE_TEXTS)
    if isinstance(value, datetime) and draw < 0.5:
        bucket_seconds = rng.choice([1, 15, 300])
        return datetime.fromtimestamp(
            value.timestamp() // bucket_seconds * bucket_seconds, timezone.utc
        )
    return value
