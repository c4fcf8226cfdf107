"""Output table layouts. Each table is a folder of the layout's name under a job's output folder."""

from dataclasses import replace

from tripline.operators.messages import MESSAGE_ID
from tripline.operators.points import (
    DAILY_THREAT_TRENDS,
    HOURLY_EVENT_STATS,
    POINT_KEY,
    WARM_TIER,
)
from tripline.operators.profiles import merge_profiles
from tripline.operators.summary import SUMMARY_KEY
from tripline.sources.schemas import SCHEMAS
from tripline.sources.tables import Layout

_MESSAGE_ID_SCHEMA = "topic string, partition_no int, msg_offset bigint"


def _seen_events_layout(name: str, extra_columns: str) -> Layout:
    """Build the layout of a job's state table of already processed events.

    Duplicates have the same ingestion time, so deduplication lookups filter on it.
    """
    base_columns = (
        "event_id bigint, ingested_at timestamp, event_time timestamp, source_ip string"
    )
    return Layout(
        f"state/{name}",
        f"{base_columns}, {extra_columns}",
        key=("event_id",),
        time="ingested_at",
    )


# Quarantined records, stored unchanged with their reject reason.

REJECTED_RECORDS = Layout(
    "quarantine/records",
    "producer string, record_id bigint, received_at timestamp, reject_reason string, record binary",
    key=("producer", "record_id"),
    time="received_at",
)
REJECTED_MESSAGES = Layout(
    "quarantine/messages",
    f"{SCHEMAS['topic_messages']}, reject_reason string",
    key=MESSAGE_ID,
    time="appended_at",
)
REJECTED_EVENTS = Layout(
    "quarantine/events",
    f"{SCHEMAS['raw_events']}, reject_reason string",
    time="ingested_at",
)
REJECTED_LINES = Layout(
    "quarantine/lines",
    "feed string, log_date date, line_text string, reject_reason string",
    time="log_date",
)

# Logs and documents.

ARCHIVE = Layout(
    "archive",
    """origin string, record_id bigint, tag string, parsed boolean, event_time timestamp,
    source_type string, data_classification string, topic string, record string""",
    time="event_time",
    partition_by=("tag",),
    format="json",
)
FILE_LINES = Layout(
    "file_lines",
    "feed string, log_date date, tag string, line_text string",
    partition_by=("feed", "log_date"),
)
FIREWALL_INDEXES = Layout(
    "indexes",
    f"""index_name string, {_MESSAGE_ID_SCHEMA}, appended_at timestamp, document string,
    kafka_metadata struct<topic string, partition int, offset bigint, key string>,
    event_time timestamp, source_ip string, destination_ip string, source_port int,
    destination_port int, protocol string, firewall_vendor string, action string,
    bytes_sent bigint, bytes_received bigint, rule_name string, threat_category string""",
    key=MESSAGE_ID,
    time="appended_at",
    partition_by=("index_name",),
)
INDEXES = replace(
    FIREWALL_INDEXES,
    columns=f"""{FIREWALL_INDEXES.columns}, severity string,
    honeypot_type string, attack_type string, raw_log string, latitude double, longitude double,
    siem_vendor string, event_type string, confidence double, correlation_id string,
    assets_affected array<string>,
    indicators array<struct<place int, type string, value string, confidence double>>""",
)
UNIFIED_EVENTS = Layout(
    "events",
    f"{_MESSAGE_ID_SCHEMA}, {SCHEMAS['raw_events']}, month string",
    key=MESSAGE_ID,
    time="ingested_at",
    partition_by=("month",),
    streamed=True,
)

# Correlation and triage.

CORRELATED_EVENTS = Layout(
    "state/correlated_events",
    f"""{_MESSAGE_ID_SCHEMA}, appended_at timestamp, event_time timestamp, source_ip string,
    event_type string, severity string""",
    key=MESSAGE_ID,
    time="appended_at",
)
WINDOW_COUNTS = Layout(
    "state/window_tallies",
    """window_start timestamp, window_end timestamp, source_ip string, event_count bigint,
    severities array<string>, event_types array<string>""",
    key=("window_start", "window_end", "source_ip"),
    time="window_start",
)
CONTACTS = Layout(
    "state/contacts",
    f"""{_MESSAGE_ID_SCHEMA}, event_time timestamp, source_ip string, destination_ip string,
    on_honeypot boolean""",
    key=MESSAGE_ID,
    time="event_time",
)
ALLOWED_INTRUDERS = Layout(
    "allowed_intruders",
    f"""{_MESSAGE_ID_SCHEMA}, event_time timestamp, source_ip string, destination_ip string,
    honeypot_events bigint, last_honeypot_time timestamp""",
    key=MESSAGE_ID,
    time="event_time",
)

ANALYSIS_TYPE = """struct<threat_level string, confidence double, attack_category string,
    recommendations array<struct<action string, priority string, description string,
    automated boolean>>, auto_response boolean>"""
ACTIONS_TYPE = """array<struct<id string, type string, priority string, description string,
    automated boolean, status string, created_at timestamp, completed_at timestamp>>"""
_VERDICT_SCHEMA = (
    f"analysis {ANALYSIS_TYPE}, actions {ACTIONS_TYPE}, ts timestamp, index_name string"
)
_ENRICHED_VERDICT_SCHEMA = f"""{_VERDICT_SCHEMA},
    threat_intelligence struct<reputation string, categories array<string>, confidence double>"""

MESSAGE_TRAINING = Layout(
    "training/messages",
    f"{_MESSAGE_ID_SCHEMA}, appended_at timestamp, event string, {_ENRICHED_VERDICT_SCHEMA}",
    key=MESSAGE_ID,
    time="appended_at",
    partition_by=("index_name",),
)
BURST_EVENT_SCHEMA = """window_start timestamp, window_end timestamp, source_ip string,
    event_count bigint, severity_levels string, attack_types string"""
BURST_TRAINING = Layout(
    "training/bursts",
    f"message_key string, window_start timestamp, event struct<{BURST_EVENT_SCHEMA}>, {_ENRICHED_VERDICT_SCHEMA}",
    key=("message_key", "window_start"),
    time="window_start",
    partition_by=("index_name",),
)
EVENT_TRAINING = Layout(
    "training/events",
    f"event struct<{SCHEMAS['raw_events']}>, {_VERDICT_SCHEMA}",
    partition_by=("index_name",),
)
ACTION_LEDGER = Layout(
    "action_ledger",
    """partition_no int, msg_offset bigint, action_no int, action_id string, action_type string,
    priority string, description string, automated boolean, status string, created_at timestamp,
    completed_at timestamp""",
    key=("action_id",),
)

# Summaries and time series.

EVENTS_SUMMARY = Layout(
    "events_summary",
    """event_date date, event_hour int, source_type string, event_type string, severity string,
    source_ip string, destination_ip string, country string, event_count bigint, risk_sum double,
    risk_count bigint, month string""",
    key=SUMMARY_KEY,
    time="event_date",
    partition_by=("month",),
    sort_by=("event_date", "event_hour", "source_type", "event_type"),
)
POINTS = Layout(
    "points",
    """tier string, measurement string, point_time timestamp, collector string,
    source_type string, severity string, threat_type string, threat_source string,
    write_id bigint, event_count bigint, threat_count bigint, risk_score double""",
    key=POINT_KEY,
    time="point_time",
    partition_by=("tier",),
    sort_by=("point_time",),
    monthly=True,
)
DERIVED_WRITES = Layout("derived_writes", SCHEMAS["measurement_points"], streamed=True)
TIERED_WRITES = Layout(
    "tiered_writes",
    f"{SCHEMAS['measurement_points']}, point_date date",
    key=("write_id",),
    time="point_date",
    partition_by=("tier", "point_date"),
)
HOURLY_EVENTS = Layout(
    f"{WARM_TIER}/hourly_events",
    """period_start timestamp, source_type string, severity string, mean_events double,
    max_events bigint""",
    key=HOURLY_EVENT_STATS.key,
    time="period_start",
    monthly=True,
)
DAILY_THREATS = Layout(
    f"{WARM_TIER}/daily_threats",
    """period_start timestamp, threat_type string, threat_source string, total_threats bigint,
    avg_risk double""",
    key=DAILY_THREAT_TRENDS.key,
    time="period_start",
    monthly=True,
)
DERIVED_SAMPLES = Layout(
    "metric_samples",
    f"{SCHEMAS['metric_samples']}, series string",
    key=("metric", "series", "sampled_at"),
    time="sampled_at",
)
SOURCE_SKETCHES = Layout(
    "source_sketches",
    "event_date date, country string, sketch binary",
    key=("event_date", "country"),
    time="event_date",
)

# Alerts and health.

MONITORED_SAMPLES = Layout(
    "state/watched_samples",
    "alert_name string, series string, sampled_at timestamp, reading double",
    time="sampled_at",
)
ALERT_HISTORY = Layout(
    "alert_history",
    """alert_name string, series string, active_at timestamp, fired_at timestamp,
    resolved_at timestamp, peak_value double, alert_severity string, summary string""",
    key=("alert_name", "series", "active_at", "resolved_at"),
    time="resolved_at",
)
HOST_STATUSES = Layout(
    "state/host_statuses",
    "snapshot_id bigint, host_name string, taken_at timestamp, overall_status string",
    key=("snapshot_id",),
    time="taken_at",
)
HEALTH_HISTORY = Layout(
    "health_history",
    """snapshot_id bigint, host_name string, changed_at timestamp, old_status string,
    new_status string""",
    key=("host_name", "changed_at", "snapshot_id"),
    time="changed_at",
)
LATEST_STATUSES = Layout(
    "state/latest_statuses",
    "host_name string, overall_status string",
    key=("host_name",),
)

# Attack chains and source profiles.

ATTACK_CHAINS = Layout(
    "attack_chains",
    """source_ip string, started_at timestamp, chain_id string, event_count bigint,
    attack_sequence array<string>, techniques array<string>, severity string,
    duration_minutes bigint, affected_assets array<string>""",
    sort_by=("started_at", "source_ip"),
)
CHAINED_EVENTS = _seen_events_layout("chained_events", "rank int")
SOURCE_RUNS = Layout(
    "source_runs",
    "source_ip string, started_at timestamp, ended_at timestamp, event_count bigint, rank int",
    key=("source_ip", "started_at", "ended_at"),
    time="ended_at",
    sort_by=("started_at", "source_ip"),
)
PROFILED_EVENTS = _seen_events_layout(
    "profiled_events",
    "source_type string, event_type string, severity string, risk_score double",
)
SOURCE_PROFILES = Layout(
    "source_profiles",
    """source_ip string, first_seen timestamp, last_seen timestamp, event_count bigint,
    last_event_id bigint, last_event_type string, severity string, max_risk double,
    source_types array<string>""",
    key=("source_ip",),
    combine=merge_profiles,
)

# The entity graph.

GRAPH_NODES = Layout(
    "graph/nodes", SCHEMAS["graph_nodes"], partition_by=("node_label",)
)
NODE_CONFLICTS = Layout(
    "quarantine/nodes",
    f"{SCHEMAS['graph_nodes']}, kept_submission_id bigint, props_differ boolean",
    key=("submission_id",),
)
_EDGE_SCHEMA = """src_label string, src_key string, rel string, dst_label string, dst_key string,
    reports bigint, first_seen timestamp, last_seen timestamp"""
GRAPH_EDGES = Layout("graph/edges", _EDGE_SCHEMA, sort_by=("rel", "src_key"))
REJECTED_EDGES = Layout("quarantine/edges", f"{_EDGE_SCHEMA}, outcome string")
GRAPHED_EVENTS = _seen_events_layout(
    "graphed_events", "destination_ip string, username string, event_type string"
)
EVENT_NODES = Layout(
    "graph/event_nodes",
    "node_label string, node_key string",
    key=("node_label", "node_key"),
    partition_by=("node_label",),
)
EVENT_EDGES = Layout(
    "graph/event_edges",
    """source_ip string, rel string, dst_key string, dst_label string, event_count bigint,
    first_seen timestamp, last_seen timestamp""",
    key=("source_ip", "rel", "dst_key"),
)

# Reports and models.

COMPLIANCE_REPORTS = Layout(
    "compliance_reports",
    """month string, control string, subject string, checked bigint, exceptions bigint,
    compliance double, target double, passed boolean""",
    partition_by=("month", "control"),
)
THREAT_MODEL_QUALITY = Layout(
    "models/threat_quality",
    """version bigint, test_events bigint, area_under_roc double, mean_squared_error double,
    baseline_squared_error double""",
)
RISK_MODEL_QUALITY = Layout(
    "models/risk_quality",
    "version bigint, test_events bigint, rmse double, baseline_rmse double",
)
