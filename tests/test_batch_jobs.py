"""Compare each batch job with an exact result to its reference SQL on sample and corrupted data."""

import re
from functools import partial

import pytest

from tests.rough import write_corrupted_copy
from tests.support import assert_same_rows, get_physical_plan, run_sql, side_by_side
from tripline.cli import find_jobs
from tripline.sql_definitions import build_job_sql

JOBS = find_jobs()
SQL = build_job_sql()
BATCH_JOBS = [
    name for name in SQL if JOBS[name].__module__.startswith("tripline.plans")
]


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    corrupted_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_copy(sample_dir, corrupted_dir)
    folders = {"sample": sample_dir, "rough": str(corrupted_dir)}
    with side_by_side(request, partial(check_job, spark, folders)) as futures:
        yield futures


def check_job(spark, folders, name, tables):
    expected = run_sql(SQL[name], folders[tables])
    result_df = JOBS[name](spark, folders[tables])
    assert expected
    assert_same_rows(result_df, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_job_matches_reference_sql_and_has_scalable_plan(request, checks, name, tables):
    checks[request.node.name].result()
