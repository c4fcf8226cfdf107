"""Check each streaming job against its reference SQL with out-of-order input and a crash."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    append_input_file,
    assert_same_rows,
    crash_after_commit,
    run_sql,
    side_by_side,
)
from tripline.cli import find_jobs
from tripline.sql_definitions import build_job_sql
from tripline.streaming.job import StreamOptions

JOBS = find_jobs()
SQL = build_job_sql()
STREAM_JOBS = [
    name for name in SQL if JOBS[name].__module__.startswith("tripline.streaming")
]
STREAMED_TABLES = (
    "log_lines",
    "syslog_payloads",
    "topic_messages",
    "raw_events",
    "measurement_points",
    "metric_samples",
    "host_snapshots",
)


def append_random_half(sample_dir: str, data_dir: Path, split_index: int) -> None:
    """Append a random half of each table, so late rows and duplicates span both halves."""
    for table in STREAMED_TABLES:
        rows = pq.read_table(f"{sample_dir}/{table}.parquet")
        shuffled_indices = np.random.default_rng(7).permutation(rows.num_rows)
        append_input_file(data_dir, table, rows.take(shuffled_indices[split_index::2]))


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    crash_dirs: set[str] = set()
    check = partial(
        check_job, spark, sample_dir, tmp_path_factory.mktemp("streams"), crash_dirs
    )
    crash_injector = crash_after_commit(
        lambda folder: folder.startswith(tuple(crash_dirs))
    )
    with crash_injector, side_by_side(request, check) as futures:
        yield futures


def check_job(spark, sample_dir, folder, doomed, name):
    data_dir = folder / name / "in"
    output_dir = str(folder / name / "out")
    run_job = partial(JOBS[name], spark, str(data_dir), StreamOptions(output_dir))
    append_input_file(
        data_dir, "geo_ranges", pq.read_table(f"{sample_dir}/geo_ranges.parquet")
    )

    append_random_half(sample_dir, data_dir, 0)
    run_job()
    append_random_half(sample_dir, data_dir, 1)
    doomed.add(output_dir)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_job()
    doomed.remove(output_dir)

    expected = run_sql(SQL[name], sample_dir)
    assert expected
    assert_same_rows(run_job(), expected)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_matches_reference_sql_after_late_data_and_crash(request, checks, name):
    checks[request.node.name].result()
