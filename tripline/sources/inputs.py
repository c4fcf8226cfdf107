"""Batch and streaming readers for the input tables.

A table is a Parquet file or directory named ``<name>.parquet`` in a data directory. A job's output
directory is also a valid data directory: its topics are read as ``topic_messages``, its event table
as ``raw_events``, and its derived points and counters as ``measurement_points`` and
``metric_samples``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline.functions.values import finite
from tripline.operators.joins import union_by_name
from tripline.session import configure
from tripline.sources import layouts
from tripline.sources.files import SharedPath, create_file_stream_reader
from tripline.sources.schemas import SCHEMAS, empty_table
from tripline.sources.tables import KeyedTable, Table
from tripline.sources.topic_tables import TOPICS_FOLDER, TopicTable

# Output tables that have an input table's columns, keyed by input table name.
_STORED_INPUT_LAYOUTS = {
    "raw_events": (Table, layouts.UNIFIED_EVENTS),
    "measurement_points": (Table, layouts.DERIVED_WRITES),
    "metric_samples": (KeyedTable, layouts.DERIVED_SAMPLES),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    dfs = [
        table.read().select(StructType.fromDDL(SCHEMAS[name]).names)
        for table in _find_stored_tables(spark, data_dir, name)
    ]
    input_path = f"{data_dir}/{name}.parquet"
    if not dfs or SharedPath(spark, input_path).exists():
        dfs.append(configure(spark).read.schema(SCHEMAS[name]).parquet(input_path))
    return _nullify_non_finite(union_by_name(*dfs))


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional lookup table, returning an empty DataFrame if it is missing."""
    if SharedPath(spark, f"{data_dir}/{name}.parquet").exists():
        return read_table(spark, data_dir, name)
    return empty_table(spark, SCHEMAS[name])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, reading its existing files and then new ones as they arrive."""
    reader = create_file_stream_reader(configure(spark), SCHEMAS[name], files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if tables := _find_stored_tables(spark, data_dir, name):
        table_dir = (
            f"{TOPICS_FOLDER}/*" if name == "topic_messages" else tables[0].layout.name
        )
        path = f"{data_dir}/{{{name}.parquet,{table_dir}/load=*}}"
        reader = reader.option("recursiveFileLookup", True)
    elif SharedPath(spark, path).is_file():
        # File streams require a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return _nullify_non_finite(reader.parquet(path))


def _find_stored_tables(spark: SparkSession, data_dir: str, name: str) -> list[Table]:
    """Find job output tables in ``data_dir`` that can be read as the input table ``name``."""
    if name == "topic_messages":
        topics = SharedPath(spark, f"{data_dir}/{TOPICS_FOLDER}").find("*")
        return [TopicTable(spark, data_dir, topic) for topic in topics]
    table_cls, layout = _STORED_INPUT_LAYOUTS.get(name, (None, None))
    if table_cls and SharedPath(spark, f"{data_dir}/{layout.name}").exists():
        return [table_cls(spark, data_dir, layout)]
    return []


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite(F.col(name)) for name in double_cols})
