"""Tests for output tables and the shared directory."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    at,
    create_df,
    message,
    get_physical_plan,
    collect_sorted_tuples,
)
from tripline.functions.times import to_micros
from tripline.operators.messages import to_messages
from tripline.session import settings, get_shared_dir
from tripline.sources import kafka
from tripline.sources.files import SharedPath
from tripline.sources.tables import STREAM_STRIDE, KeyedTable, Layout, Table
from tripline.sources.topic_tables import TopicTable, latest_by_key

LAYOUT = Layout("counts", "name string, total bigint", key=("name",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, LAYOUT.columns, pairs)


def add_up(counts):
    return counts.groupBy("name").agg(F.sum("total").alias("total"))


def test_append_is_atomic_and_idempotent(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), LAYOUT)
    failing_expr = F.when(F.col("name") == "b", F.raise_error("lost")).otherwise(1)
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.append(
            rows(("a", 1), ("b", 1)).repartition(2).withColumn("total", failing_expr), 0
        )
    assert table.is_new() and collect_sorted_tuples(table.read()) == []

    table.append(rows(("a", 1)), 0)
    table.append(rows(("replayed", 1)), 0)
    assert table.append(rows(("b", 2))) == 1
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1)]


def test_append_new_deduplicates_and_returns_same_rows_on_replay(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.append_new(rows(("a", 1), ("a", 1), (None, 3)), 0)
    for _ in range(2):
        assert collect_sorted_tuples(
            table.append_new(rows(("a", 1), ("b", 2), (None, 3)), 1)
        ) == [("b", 2)]
    assert table.read().count() == 3


def test_key_lookup_pushes_down_time_filter(spark, tmp_path):
    layout = Layout("timed", "id int, time timestamp", key=("id", "time"), time="time")
    table = KeyedTable(spark, str(tmp_path), layout)
    batch_df = create_df(spark, layout.columns, [(1, at(0))])
    table.upsert(batch_df)
    table.upsert(batch_df)
    assert "GreaterThanOrEqual(time," in get_physical_plan(table.read_near(batch_df))


def test_keyed_table_merges_upserts_and_deletes_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), LAYOUT)
    table.merge(rows(("a", 1), ("b", 1), (None, 1)), add_up, 0)
    for _ in range(2):
        table.merge(rows(("a", 10), (None, 10)), add_up, 1)
    assert collect_sorted_tuples(table.read()) == [(None, 11), ("a", 11), ("b", 1)]

    table.upsert(rows(("a", 5)), replacing=table.read().filter("name IS NOT NULL"))
    assert collect_sorted_tuples(table.read()) == [(None, 11), ("a", 5)]
    assert collect_sorted_tuples(table.read_load(2)) == [("a", 5)]


def test_compaction_preserves_rows_in_single_load(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), replace(LAYOUT, partition_by=("name",)))
    for total, name in enumerate("abac"):
        table.upsert(rows((name, total)))
    table.upsert(rows(), replacing=rows(("b", 1)))

    table.compact()

    assert all("load=6" in file for file in table.read().inputFiles())
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("c", 3)]


def test_micro_batch_file_listing_and_reads_do_not_grow_with_history(spark, tmp_path):
    layout = Layout("timed", "id int, time timestamp", key=("id",), time="time")
    table = Table(spark, str(tmp_path), layout, exclusive=True)
    file_counts = []
    with mock.patch.object(
        SharedPath, "find", autospec=True, side_effect=SharedPath.find
    ) as mock_find:
        for batch_id in range(1, 81):
            batch_df = create_df(
                spark, layout.columns, [(batch_id, at(batch_id * 21_600))]
            ).coalesce(1)
            lookback_ranges = [(to_micros(at((batch_id - 4) * 21_600)), None)]
            file_counts.append(len(table.read_during(lookback_ranges).inputFiles()))
            table.append(batch_df, batch_id * STREAM_STRIDE)

    assert not any("load=*" in call.args[1] for call in mock_find.call_args_list)
    assert max(file_counts[64:]) <= max(file_counts[:24]) <= 10
    assert len(list(tmp_path.glob("timed/**/load=*"))) <= 16
    reopened_table = Table(spark, str(tmp_path), layout)
    assert collect_sorted_tuples(reopened_table.read(), "id") == [
        (batch_id,) for batch_id in range(1, 81)
    ]
    assert reopened_table.append_new(
        create_df(spark, layout.columns, [(1, at(21_600))])
    ).isEmpty()


def test_load_merging_preserves_upserts_deletes_and_overwrites_across_restarts(
    spark, tmp_path, rows
):
    expected = {}
    for batch_id in range(1, 18):
        table, name = (
            KeyedTable(spark, str(tmp_path), LAYOUT, exclusive=True),
            "abcde"[batch_id % 5],
        )
        if batch_id == 3:
            table.replace(rows(("gone", 0), ("kept", 0)))
            expected = {"kept": 0}
        deletes_df = rows(("gone", 0)) if batch_id == 10 else None
        for _ in range(1 + (batch_id == 8)):
            table.upsert(
                rows((name, batch_id)), batch_id * STREAM_STRIDE, replacing=deletes_df
            )
        expected[name] = batch_id
    assert dict(collect_sorted_tuples(table.read())) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 5


def test_topic_stream_reads_each_message_once_and_skips_empty_loads(
    spark, tmp_path, rows
):
    topic = TopicTable(spark, str(tmp_path), "news", exclusive=True)
    batch_sizes = []
    for batch_id in range(1, 18):
        input_df = rows(*[("a", batch_id)] * (batch_id % 2)).coalesce(1)
        topic.append(
            to_messages(input_df, F.col("name"), F.lit(at(0))), batch_id * STREAM_STRIDE
        )
    writer = topic.stream(files_per_batch=4).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start().awaitTermination()
    assert batch_sizes == [4, 4, 1]
    assert topic.read().count() == 9 and len(topic.read().inputFiles()) == 3


def test_batch_load_id_does_not_collide_with_micro_batch_load_id(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), LAYOUT)
    table.append(rows(), STREAM_STRIDE - 1)
    assert table.append(rows()) == STREAM_STRIDE + 1


def test_replace_overwrites_only_written_and_covered_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), replace(LAYOUT, partition_by=("name",)))
    table.replace(
        rows(("a", 1), ("a", 2), ("b/[x]=*", 1), ("c", 1), ("d{e,f}", 1), ("", 1))
    )
    table.replace(
        rows(("a", 3)), covers=lambda partition: partition["name"] == "b/[x]=*"
    )
    assert collect_sorted_tuples(table.read()) == [
        ("", 1),
        ("a", 3),
        ("c", 1),
        ("d{e,f}", 1),
    ]


def test_files_are_partitioned_and_sorted_by_layout(spark, tmp_path, rows):
    layout = replace(LAYOUT, partition_by=("name",), sort_by=("total",))
    Table(spark, str(tmp_path), layout).append(
        rows(("a", 3), ("b", 2), ("a", 1)).coalesce(1)
    )
    [file] = tmp_path.glob("counts/load=1/name=a/*.parquet")
    assert pq.ParquetFile(file).read().to_pydict() == {"total": [1, 3]}


def test_sorted_load_files_have_non_overlapping_ranges(spark, tmp_path):
    table = Table(spark, str(tmp_path), replace(LAYOUT, sort_by=("total",)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.append(
            spark.range(1000).selectExpr("'a' AS name", "id * 7 % 1000 AS total")
        )
    files = sorted(tmp_path.glob("counts/load=1/*.parquet"))
    totals = [
        total
        for file in files
        for total in pq.ParquetFile(file).read()["total"].to_pylist()
    ]
    assert len(files) > 1 and totals == list(range(1000))


def test_purge_deletes_only_files_written_by_current_run(spark, tmp_path, rows):
    layout = replace(LAYOUT, partition_by=("name",))
    Table(spark, str(tmp_path), layout).replace(rows(("a", 1)))
    table = Table(spark, str(tmp_path), layout)
    table.replace(rows(("a", 2)))
    table.replace(rows(("a", 3)))

    assert table.purge() == [f"{tmp_path}/counts/load=1/name=a"]
    remaining_loads = sorted(
        path.parent.name for path in tmp_path.glob("counts/*/name=a")
    )
    assert remaining_loads == ["load=1", "load=3"]
    assert collect_sorted_tuples(table.read()) == [("a", 3)]


def test_published_messages_have_unique_offsets_and_deduplicate_to_latest_per_key(
    spark, tmp_path, rows
):
    topic = TopicTable(spark, str(tmp_path), "news")
    for batch_df in (rows(("a", 1), ("b", 2), ("", 3)), rows(("a", 4))):
        topic.append(
            to_messages(
                batch_df, F.col("total").cast("string"), F.lit(at(0)), F.col("name")
            )
        )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    topic.read(), "topic", "partition_no", "msg_offset"
                )
            )
        )
        == 4
    )
    assert collect_sorted_tuples(
        latest_by_key(topic.read()), "msg_key", "msg_value"
    ) == [
        (None, b"3"),
        (b"a", b"4"),
        (b"b", b"2"),
    ]


def test_kafka_connector_records_round_trip(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint,
        timestamp timestamp, timestampType int"""
    messages_df = kafka.from_connector(
        create_df(spark, schema, [(b"k", b"v", "news", 0, 7, at(0), 0)])
    )
    expected_df = create_df(
        spark, "topic_messages", [message(7, "news", b"v", msg_key=b"k")]
    )
    assert messages_df.dtypes == expected_df.dtypes and collect_sorted_tuples(
        messages_df
    ) == collect_sorted_tuples(expected_df)
    assert collect_sorted_tuples(
        kafka.to_connector(messages_df), "topic", "key", "value"
    ) == [("news", b"k", b"v")]


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock(**{"sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
