"""Jobs that report on the health of monitored hosts and their services."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripline import topics
from tripline.operators import health
from tripline.operators.health import SERVICES, Service
from tripline.session import materialize, resolve_output_root
from tripline.sources.inputs import read_table
from tripline.sources.topic_tables import TopicTable


def publish_fleet_health_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    services: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Evaluate each host snapshot and publish its health report idempotently."""
    service_health = health.with_service_health(
        read_table(spark, data_dir, "host_snapshots"), services
    )
    reports = health.with_host_health(materialize(service_health.distinct()))
    messages = health.reports_to_messages(reports)
    TopicTable(
        spark, resolve_output_root(spark, output_dir), topics.ENRICHED
    ).append_unseen(messages)
    return reports.select(
        "snapshot_id",
        "host_name",
        "taken_at",
        "closed_ports",
        "missing_processes",
        "failed_services",
        "overall_status",
    )


def report_service_availability(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Report daily availability per service and host, distinguishing port and process failures."""
    service_health = health.with_service_health(
        read_table(spark, data_dir, "host_snapshots"), services
    )
    return health.daily_availability(service_health)


def report_service_outages(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """List service outages per host, with their start time, recovery time and duration."""
    service_health = health.with_service_health(
        read_table(spark, data_dir, "host_snapshots"), services
    )
    return health.find_outages(health.with_host_health(service_health))
