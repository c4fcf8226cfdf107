"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Use UTC for day and hour boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # One IP address can account for a third of the rows, so always split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Performance-only settings. The CLI applies each one unless the session already sets it.
TUNING_SETTINGS = {
    # A compressed megabyte of logs takes seconds to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # The JVM does not JIT-compile larger methods, and a full template's checks can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Most jobs start by deduplicating nearly unique rows, where lookups in the small first-level
    # hash map always miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A month of daily sketches fits in memory, so avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}
_SHORT_LIVED_CACHE_SETTINGS = {
    # Compressing rows that are only read once or twice costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small partitions as usual to avoid writing many small files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the operators require. Readers call this automatically."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def tune(spark: SparkSession) -> SparkSession:
    """Apply ``TUNING_SETTINGS`` as defaults, for a session dedicated to this library's jobs."""
    for name, value in TUNING_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="tripline-")


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/tripline-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative jobs.
    """
    path = resolve_output_root(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several actions, and unpersist them on exit."""
    with settings(rows.sparkSession, _SHORT_LIVED_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
