"""Compare time-bucketed operators with brute-force results on rows near bucket boundaries."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, records, collect_sorted_tuples
from tripline.operators import timeline

SCHEMA = "id int, key string, time timestamp, value int"


def make_skewed_rows(num_rows=400):
    rng = random.Random(3)
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot", "hot", "hot", "cold", f"rare{row_id % 9}"]),
            "time": at(
                rng.randrange(-40, 40) * 150 + rng.choice([0, 0, 1e-6, -1e-6, 7])
            ),
            "value": rng.choice([None, *range(12)]),
        }
        for row_id in range(num_rows)
    ]


def get_trailing_window_rows(row, rows, duration, closed):
    def is_in_window(time):
        start = row["time"] - duration
        boundary_included = {start: closed != "end", row["time"]: closed != "start"}
        return boundary_included.get(time, start < time < row["time"])

    return [
        other
        for other in rows
        if other["key"] == row["key"] and is_in_window(other["time"])
    ]


@pytest.mark.parametrize("closed", ["start", "end", "both"])
@pytest.mark.parametrize("minutes", [5, 25, 60])
def test_trailing_aggregates(spark, minutes, closed):
    rows = make_skewed_rows()
    duration = timedelta(minutes=minutes)
    aggregates = {
        "small": timeline.count(F.col("value") < 6),
        "most": timeline.greatest(F.col("value")),
        "fewest": timeline.least(F.col("value")),
    }
    window = timeline.TrailingWindow(["key"], "time", duration, closed)
    result_df = timeline.trailing_aggregates(
        create_df(spark, SCHEMA, rows), F.expr("id > 99"), window, aggregates
    )

    def compute_expected(row):
        values = [
            o["value"]
            for o in get_trailing_window_rows(row, rows, duration, closed)
            if o["value"] is not None
        ]
        small_count = sum(value < 6 for value in values)
        return (
            row["id"],
            small_count,
            max(values, default=None),
            min(values, default=None),
        )

    assert collect_sorted_tuples(result_df, "id", *aggregates) == [
        compute_expected(row) for row in rows[100:]
    ]


def test_trailing_distinct_count(spark):
    rows = make_skewed_rows()
    duration = timedelta(minutes=10)
    df = create_df(spark, SCHEMA, rows)
    result_df = timeline.trailing_distinct_count(
        df, df, timeline.TrailingWindow(["key"], "time", duration), "value"
    )
    assert collect_sorted_tuples(result_df, "id", "distinct_values") == [
        (
            row["id"],
            len(
                {
                    other["value"]
                    for other in get_trailing_window_rows(row, rows, duration, "both")
                }
                - {None}
            ),
        )
        for row in rows
    ]


def test_previous_row_and_position_carry_across_time_buckets(spark):
    rows = sorted(make_skewed_rows(), key=lambda row: (row["time"], row["id"]))
    df = create_df(spark, SCHEMA, rows)
    result_df = timeline.with_previous(
        df, ["key"], ["time", "id"], ["value"], timedelta(minutes=5)
    )
    actual_by_id = {row["id"]: row for row in records(result_df)}
    for index, row in enumerate(rows):
        preceding_rows = [other for other in rows[:index] if other["key"] == row["key"]]
        previous = (
            {name: preceding_rows[-1][name] for name in ("time", "id", "value")}
            if preceding_rows
            else None
        )
        assert actual_by_id[row["id"]] == {
            **row,
            "position": len(preceding_rows) + 1,
            "previous": previous,
        }


def test_nested_interval_does_not_split_run(spark):
    intervals = [(0, 100), (10, 20), (110, 110), (121, 130)]
    rows = [("key", at(start), at(end)) for start, end in intervals]
    df = create_df(spark, "key string, started_at timestamp, ended_at timestamp", rows)
    result_df = timeline.with_run_start(df, ["key"], timedelta(seconds=10))
    assert collect_sorted_tuples(result_df, "run_start") == [
        (at(0),),
        (at(0),),
        (at(0),),
        (at(121),),
    ]
