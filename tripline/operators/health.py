"""Fleet health: service state per snapshot, availability, outages and status changes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.json_fields import WRITE_OPTIONS, to_json
from tripline.functions.times import seconds_between
from tripline.functions.values import finite
from tripline.operators.messages import to_messages
from tripline.operators.timeline import with_previous
from tripline.session import materialize


@dataclass(frozen=True)
class Service:
    """A monitored service.

    It is healthy if its port is open and any process name or argument contains ``process``.
    """

    name: str
    port: int
    process: str


# The services that every monitored host is expected to run.
SERVICES = (
    Service("kafka", 9092, "kafka"),
    Service("elasticsearch", 9200, "elasticsearch"),
    Service("influxdb", 8086, "influxd"),
    Service("clickhouse", 9000, "clickhouse-server"),
    Service("neo4j", 7474, "neo4j"),
    Service("fluent-bit", 2020, "fluent-bit"),
)

# A host is critical when CPU or memory usage exceeds this threshold.
CRITICAL_PERCENT = 90

SNAPSHOT_ORDER = ("taken_at", "snapshot_id")


def with_service_health(
    snapshots: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Replace each snapshot's ``probes`` and ``processes`` with a ``services`` array.

    Its elements are ``struct(service, port_open, process_running, healthy)``, sorted by name.
    """
    open_ports = F.filter("probes", lambda probe: probe["port_open"])["port"]
    # Join with NUL, which no pattern contains, so a match cannot span two arguments.
    process_text = F.concat_ws(
        "\0", "processes.process_name", F.flatten(F.array_compact("processes.cmdline"))
    )

    def check_service(service: Service) -> Column:
        port_open = F.array_contains("open_ports", service.port).eqNullSafe(True)
        process_running = F.col("words").contains(service.process)
        return F.struct(
            F.lit(service.name).alias("service"),
            port_open.alias("port_open"),
            process_running.alias("process_running"),
            (port_open & process_running).alias("healthy"),
        )

    sorted_services = sorted(services, key=lambda service: service.name)
    return (
        snapshots.withColumns({"open_ports": open_ports, "words": process_text})
        .withColumn("services", F.array(*map(check_service, sorted_services)))
        .drop("probes", "processes", "open_ports", "words")
    )


def with_host_health(service_health: DataFrame) -> DataFrame:
    """Add the services failing each check and an overall status to ``with_service_health`` rows."""
    is_overloaded = F.greatest("cpu_percent", "memory_percent") > CRITICAL_PERCENT
    is_degraded = F.array_contains("services.healthy", False)
    return service_health.withColumns(
        {
            "closed_ports": _services_where(lambda state: ~state["port_open"]),
            "missing_processes": _services_where(
                lambda state: ~state["process_running"]
            ),
            "failed_services": _services_where(lambda state: ~state["healthy"]),
            "overall_status": (
                F.when(is_overloaded, "critical")
                .when(is_degraded, "degraded")
                .otherwise("healthy")
            ),
        }
    )


def _services_where(predicate: Callable[[Column], Column]) -> Column:
    return F.filter("services", predicate)["service"]


def health_report() -> Column:
    """Serialise a ``with_host_health`` row as a JSON report for publishing."""
    system = F.struct(
        "cpu_percent",
        "memory_percent",
        "disk_percent",
        F.transform("load_average", finite).alias("load_average"),
    )
    services = F.map_from_arrays(
        "services.service",
        F.transform("services", lambda state: state.dropFields("service")),
    )
    return to_json(
        "snapshot_id",
        "host_name",
        F.col("taken_at").alias("timestamp"),
        system.alias("system"),
        services.alias("services"),
        "overall_status",
    )


def reports_to_messages(reports: DataFrame) -> DataFrame:
    """Convert ``with_host_health`` rows to messages.

    Each message is keyed by ``snapshot_id`` and timestamped with ``received_at``.
    """
    return to_messages(
        reports, health_report(), "received_at", F.col("snapshot_id").cast("string")
    )


def read_reports(
    df: DataFrame, report_column: str, *passthrough_columns: str
) -> DataFrame:
    """Parse published JSON reports into snapshot, resource usage and health status columns."""
    schema = """snapshot_id bigint, host_name string, timestamp timestamp, overall_status string,
        system struct<cpu_percent double, memory_percent double>,
        services map<string, struct<healthy boolean>>"""
    failed_services = F.map_keys(
        F.map_filter("services", lambda _, state: ~state["healthy"])
    )
    parsed = F.inline(F.array(F.from_json(report_column, schema, WRITE_OPTIONS)))
    return df.select(parsed, *passthrough_columns).select(
        "snapshot_id",
        "host_name",
        F.col("timestamp").alias("taken_at"),
        "system.*",
        F.sort_array(failed_services).alias("failed_services"),
        "overall_status",
        *passthrough_columns,
    )


def _deduplicate_snapshots(snapshots: DataFrame, column: str) -> DataFrame:
    """Select the snapshot keys and ``column``, dropping duplicates caused by resends."""
    return snapshots.select("host_name", *SNAPSHOT_ORDER, column).distinct()


def daily_availability(service_health: DataFrame) -> DataFrame:
    """Compute snapshot counts, failures per check and availability by host, day and service."""
    return (
        _deduplicate_snapshots(service_health, "services")
        .select(
            "host_name",
            F.to_date("taken_at").alias("snapshot_date"),
            F.inline("services"),
        )
        .groupBy("host_name", "snapshot_date", "service")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if(~F.col("port_open")).alias("port_closed"),
            F.count_if(~F.col("process_running")).alias("process_missing"),
            F.count_if("healthy").alias("healthy"),
        )
        .withColumn("availability", F.col("healthy") / F.col("snapshots"))
    )


def find_outages(reports: DataFrame) -> DataFrame:
    """Return one row per host, service and run of consecutive failed snapshots.

    ``reports`` contains ``with_host_health`` rows. Only state transitions are kept. Failures and
    recoveries alternate, so each recovery is paired with the preceding transition.
    """
    failed = F.col("failed_services")
    snapshots = materialize(_deduplicate_snapshots(reports, "failed_services"))
    prev_failed = F.coalesce("previous.failed_services", F.array())
    changed = F.concat(
        F.array_except(failed, prev_failed), F.array_except(prev_failed, failed)
    )
    transitions = materialize(
        with_previous(snapshots, ["host_name"], SNAPSHOT_ORDER, ["failed_services"])
        .withColumn("service", F.explode(changed))
        .select(
            "host_name",
            "service",
            *SNAPSHOT_ORDER,
            F.col("position").alias("number"),
            F.array_contains(failed, F.col("service")).alias("down"),
        )
    )
    transition = F.struct(*SNAPSHOT_ORDER, "number")
    outages = (
        with_previous(transitions, ["host_name", "service"], SNAPSHOT_ORDER, ["number"])
        .withColumn(
            "start", F.when(F.col("down"), transition).otherwise(F.col("previous"))
        )
        .groupBy("host_name", "service", "start")
        .agg(F.max(F.when(~F.col("down"), transition)).alias("recovery"))
    )
    # An ongoing outage extends through the host's last snapshot.
    end_positions = snapshots.groupBy("host_name").agg((F.count("*") + 1).alias("end"))
    is_recovered = F.col("recovery").isNotNull()
    resolved = outages.filter(is_recovered).withColumn("end", F.col("recovery.number"))
    return resolved.unionByName(
        outages.filter(~is_recovered).join(end_positions, "host_name")
    ).select(
        F.col("start.snapshot_id").alias("first_snapshot_id"),
        "service",
        "host_name",
        F.col("start.taken_at").alias("started_at"),
        F.col("recovery.taken_at").alias("recovered_at"),
        (F.col("end") - F.col("start.number")).alias("failed_snapshots"),
        seconds_between("start.taken_at", "recovery.taken_at").alias("outage_seconds"),
    )


def find_status_changes(statuses: DataFrame) -> DataFrame:
    """Return each host's first snapshot and any whose status differs from the previous one."""
    old_status = F.col("previous.overall_status")
    return (
        with_previous(statuses, ["host_name"], SNAPSHOT_ORDER, ["overall_status"])
        .filter(~old_status.eqNullSafe(F.col("overall_status")))
        .select(*statuses.columns, old_status.alias("old_status"))
        .withColumnsRenamed({"taken_at": "changed_at", "overall_status": "new_status"})
    )
