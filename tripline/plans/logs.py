"""Jobs that process raw log lines and syslog payloads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.times import DAY
from tripline.operators import firewall, syslog
from tripline.operators.delivery import find_feed_gaps
from tripline.operators.honeypot import normalize_cowrie
from tripline.operators.rejects import accepted, count_outcomes, with_outcome
from tripline.operators.shipping import count_file_lines, tag_file_lines
from tripline.session import materialize, resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.log_files import LOG_FILE_PATTERN, read_log_lines
from tripline.sources.tables import Table


def parse_firewall_syslog_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse firewall messages received over TCP into timestamp, device, log type and message."""
    headers = syslog.parse_firewall_headers(
        read_table(spark, data_dir, "syslog_payloads")
    )
    return headers.filter(F.col("parsed").isNotNull()).select(
        "payload_id", "event_time", "parsed.*"
    )


def merge_auth_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the authentication log and the SSH unit's journal into one typed feed."""
    return syslog.read_auth_records(read_table(spark, data_dir, "log_lines"))


def detect_ssh_bruteforce_success(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = timedelta(minutes=10),
    min_failures: int = 5,
) -> DataFrame:
    """Find successful SSH logins that follow repeated failures from the same IP address."""
    logins = materialize(syslog.extract_ssh_logins(merge_auth_logs(spark, data_dir)))
    return syslog.detect_brute_force_logins(logins, lookback, min_failures)


def detect_port_scans(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(minutes=5),
    threshold: int = 10,
) -> DataFrame:
    """Find sources in the firewall logs that contact many ports or hosts within one time window."""
    events = accepted(
        firewall.parse_firewall_logs(read_table(spark, data_dir, "syslog_payloads"))
    )
    return firewall.detect_port_scans(events, window, threshold)


def report_ingest_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily ingestion outcomes of honeypot and firewall records, and quarantine rejects."""
    lines = normalize_cowrie(read_table(spark, data_dir, "log_lines"))
    payloads = firewall.parse_firewall_logs(
        read_table(spark, data_dir, "syslog_payloads")
    )
    outcomes = materialize(
        with_outcome(lines, "honeypot", "line_id", "line_text").unionByName(
            with_outcome(payloads, "firewall", "payload_id", "payload")
        )
    )
    rejects = outcomes.filter(F.col("reject_reason").isNotNull())
    Table(
        spark, resolve_output_root(spark, output_dir), layouts.REJECTED_RECORDS
    ).append_new(rejects)
    return count_outcomes(outcomes)


def detect_silent_sensors(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = DAY
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in which a sensor or server sent no log lines."""
    return find_feed_gaps(read_table(spark, data_dir, "log_lines"), gap_threshold)


def backfill_rotated_logs(
    spark: SparkSession,
    log_dir: str,
    output_dir: str | None = None,
    pattern: str = LOG_FILE_PATTERN,
) -> DataFrame:
    """Backfill the log line table from rotated log files and return its line counts.

    A rerun overwrites the feeds and days for which it finds files.
    """
    lines = tag_file_lines(read_log_lines(spark, log_dir, pattern))
    table = Table(spark, resolve_output_root(spark, output_dir), layouts.FILE_LINES)
    table.replace(lines)
    return count_file_lines(table.read())
