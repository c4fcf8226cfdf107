"""Helpers for building small tables and comparing results."""

import io
import json
import math
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripline.functions.times import utc
from tripline.sources.files import SharedPath
from tripline.sources.schemas import SCHEMAS

START = utc(2025, 1, 5)

_STDOUT_LOCK = threading.Lock()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def create_arrow_table(ddl_or_table: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or mappings, filling missing columns with null."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(ddl_or_table, ddl_or_table))
    )
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    assert all(set(row) <= set(schema.names) for row in row_dicts)
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(
    spark: SparkSession, ddl_or_table: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a DDL schema string or the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(ddl_or_table, rows))


def append_input_file(
    data_dir: Path, table: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> Path:
    """Append one Parquet file to an input table to simulate newly arrived rows."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows),
        staging_path,
    )
    return staging_path.rename(table_dir / staging_path.name[1:])


def message(
    offset: int, topic: str, value: object, second: float = 0, **overrides: object
) -> dict:
    """Build a ``topic_messages`` row, serializing ``value`` as JSON unless it is bytes or null."""
    is_raw = value is None or isinstance(value, bytes)
    return {
        "msg_offset": offset,
        "topic": topic,
        "partition_no": 0,
        "appended_at": at(second),
        "msg_value": value if is_raw else json.dumps(value).encode(),
        **overrides,
    }


def line(line_id: int, text: object, second: float = 0, feed: str = "cowrie") -> dict:
    """Build a ``log_lines`` row, serializing ``text`` as JSON if it is a mapping."""
    return {
        "line_id": line_id,
        "received_at": at(second),
        "host_name": "sensor",
        "feed": feed,
        "line_text": json.dumps(text) if isinstance(text, Mapping) else text,
    }


def event(
    event_id: int, second: float | None, source_ip: str | None = "1.1.1.1", **overrides
) -> dict:
    """Build a ``raw_events`` row with no ingestion delay."""
    return {
        "event_id": event_id,
        "event_time": None if second is None else at(second),
        "ingested_at": at(second or 0),
        "source_ip": source_ip,
        **overrides,
    }


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts of plain Python values, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def evaluate(
    spark: SparkSession, data_type: str, values: Iterable, expression: Column
) -> list:
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    input_df = create_df(spark, f"place int, value {data_type}", enumerate(values))
    result_df = input_df.withColumn("result", expression).select(
        "place", F.col("result")
    )
    return [
        row["result"]
        for row in sorted(records(result_df), key=lambda row: row["place"])
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including per-operator details."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return text.getvalue()


@contextmanager
def crash_after_commit(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Crash after committing a load whose path matches ``is_fatal``, before the job records it."""
    original_rename = SharedPath.rename

    def rename_and_crash(source: SharedPath, target: SharedPath) -> None:
        original_rename(source, target)
        if is_fatal(str(target)):
            raise RuntimeError("simulated crash")

    with mock.patch.object(SharedPath, "rename", rename_and_crash):
        yield


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool with the parameters of each selected test in the module.

    A single job on the sample tables leaves most cores idle. Yields futures keyed by test name.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(6)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: Path | str) -> list[dict]:
    """Run DuckDB SQL over the input tables in ``data_dir``, treating missing tables as empty."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            arrow_table = (
                pq.read_table(path) if path.exists() else create_arrow_table(table, [])
            )
            connection.register(table, arrow_table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    assert not expected or df.columns == list(expected[0])
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _close(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted and type(actual) is type(wanted)


def _sort_key(row: tuple) -> list:
    """Build a nulls-first sort key. Doubles only break ties, since rounding errors may differ."""
    keys = [
        (value is not None, 0 if isinstance(value, float) else _to_comparable(value))
        for value in row
    ]
    return keys + [(True, value) for value in row if isinstance(value, float)]


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value
