"""Data retention and compliance reporting jobs."""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.values import map_lookup
from tripline.operators import points
from tripline.operators.compliance import assess_controls
from tripline.operators.joins import null_safe_anti_join, union_by_name
from tripline.plans import defaults
from tripline.session import resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import Table


def expire_writes(table: Table, as_of: datetime) -> None:
    """Remove writes past their tier's retention period from a table partitioned by tier and day.

    Partitions before the cutoff are emptied. Only those that span the cutoff are rewritten.
    """
    cutoffs = points.retention_cutoffs(as_of)

    def starts_before_cutoff(partition: Mapping[str, str]) -> bool:
        day_start = datetime.fromisoformat(partition["point_date"]).replace(
            tzinfo=timezone.utc
        )
        return partition["tier"] in cutoffs and day_start < cutoffs[partition["tier"]]

    cutoff = map_lookup(F.col("tier"), cutoffs)
    point_date = F.col("point_date")
    candidates = table.read(within=starts_before_cutoff)
    if not candidates.filter(F.col("point_time") < cutoff).isEmpty():
        cutoff_day_writes = candidates.filter(point_date == F.to_date(cutoff))
        table.replace(
            points.apply_retention(cutoff_day_writes, as_of),
            covers=starts_before_cutoff,
        )
    table.purge()


def apply_retention_policy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.REPORT_TIME,
) -> DataFrame:
    """Store writes by tier and day, apply retention, and report retained and expired counts.

    Later runs append only new, unexpired writes. Expired files are deleted if this run wrote them.
    Expired files from earlier runs are never read again and are logged for the table owner to
    delete.
    """
    writes = read_table(spark, data_dir, "measurement_points").withColumn(
        "point_date", F.to_date("point_time")
    )
    table = Table(spark, resolve_output_root(spark, output_dir), layouts.TIERED_WRITES)
    incoming = writes if table.is_new() else points.apply_retention(writes, as_of)
    new_writes = null_safe_anti_join(
        incoming, table.read_near(incoming), table.layout.key
    )
    table.append(new_writes.hint("rebalance", *table.layout.partition_by))
    expire_writes(table, as_of)
    retained = table.read()
    expired = null_safe_anti_join(writes, retained, table.layout.key).withColumn(
        "gone", F.lit(True)
    )
    return (
        union_by_name(expired, retained.withColumn("kept_time", F.col("point_time")))
        .groupBy("tier", "measurement", "point_date")
        .agg(
            F.count("kept_time").alias("kept"),
            F.count("gone").alias("expired"),
            F.min("kept_time").alias("oldest_kept"),
        )
    )


def build_compliance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = defaults.REPORT_TIME,
    first_month: str | None = None,
) -> DataFrame:
    """Write monthly compliance reports for the logging, review, inventory and retention controls.

    Only reports from ``first_month`` (``yyyy-MM``) up to ``as_of`` are overwritten. By default,
    the period is the month that contains or ends at ``as_of``, plus any earlier months without a
    report. Returns all stored reports.
    """
    findings = assess_controls(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "measurement_points"),
        read_table(spark, data_dir, "graph_nodes"),
        as_of,
    )
    reports = Table(
        spark, resolve_output_root(spark, output_dir), layouts.COMPLIANCE_REPORTS
    )
    if first_month:
        findings = findings.filter(F.col("month") >= first_month)
    else:
        finalized = reports.read().filter(
            F.col("month") < f"{as_of - timedelta.resolution:%Y-%m}"
        )
        findings = null_safe_anti_join(findings, finalized, ["month"])
    reports.replace(findings)
    return reports.read()
