"""Schema definitions for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "log_lines": """
        line_id bigint, received_at timestamp, host_name string, feed string, line_text string""",
    "syslog_payloads": "payload_id bigint, received_at timestamp, transport string, payload binary",
    "topic_messages": """
        msg_offset bigint, topic string, partition_no int, appended_at timestamp,
        msg_key binary, msg_value binary""",
    "raw_events": """
        event_id bigint, event_time timestamp, ingested_at timestamp, source_type string,
        event_type string, severity string, source_ip string, destination_ip string,
        country string, username string, risk_score double, verdict int""",
    "measurement_points": """
        write_id bigint, written_at timestamp, tier string, measurement string,
        point_time timestamp, collector string, source_type string, severity string,
        threat_type string, threat_source string, event_count bigint, threat_count bigint,
        risk_score double""",
    "metric_samples": """
        metric string, label_set map<string,string>, sampled_at timestamp, received_at timestamp,
        reading double""",
    "host_snapshots": """
        snapshot_id bigint, host_name string, host_ip string, taken_at timestamp,
        received_at timestamp, cpu_percent double, memory_percent double, disk_percent double,
        load_average array<double>, probes array<struct<port int, port_open boolean>>,
        processes array<struct<process_name string, cmdline array<string>>>""",
    "graph_nodes": """
        submission_id bigint, seen_at timestamp, node_label string, node_key string,
        props map<string,string>""",
    "graph_edges": """
        edge_id bigint, seen_at timestamp, src_label string, src_key string, rel string,
        dst_label string, dst_key string""",
    "geo_ranges": """
        ip_start bigint, ip_end bigint, country string, city string, latitude double,
        longitude double""",
    "cidr_reputation": """
        list_position bigint, cidr string, reputation string, categories array<string>,
        confidence double""",
    "technique_map": "event_type string, technique_id string",
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame whose joins and unions the Spark optimizer can eliminate."""
    return spark.createDataFrame([], schema).limit(0)
