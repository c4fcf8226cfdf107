"""Tests for starting, stopping and resuming streaming jobs."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import append_input_file, message, collect_sorted_tuples
from tripline.sources.tables import Layout
from tripline.streaming.job import StreamJob, StreamOptions


def relay(spark, data_dir, options, name="relay"):
    """Return a two-stage job that forwards messages through a topic, and its sink table."""
    job = StreamJob(spark, str(data_dir), options)
    topic = job.topic("relayed")
    table = job.table(Layout("values", "msg_value binary"))
    job.add_stage(name, job.source("topic_messages"), topic.append)
    job.add_stage("store", topic.stream(), table.append)
    return job, table


def test_job_with_trigger_interval_runs_all_stages_until_stopped(spark, tmp_path):
    append_input_file(tmp_path, "topic_messages", [])
    job, table = relay(spark, tmp_path, StreamOptions(interval="200 milliseconds"))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run)
        append_input_file(tmp_path, "topic_messages", [message(1, "any", b"hello")])
        deadline = time.monotonic() + 120
        while (
            table.read().isEmpty() and not future.done() and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        was_running = not future.done()
        spark.streams.active[0].stop()
        future.result()
    assert was_running and not spark.streams.active
    assert collect_sorted_tuples(table.read()) == [(b"hello",)]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    for offset in range(2):
        input_file = append_input_file(
            tmp_path, "topic_messages", [message(offset, "any", offset)]
        )
        os.utime(input_file, (0, time.time() - offset * 90 * 86_400))
        job, table = relay(spark, tmp_path, options)
        job.run()
    assert table.read().count() == 2


def test_job_resumes_after_compaction_but_not_without_checkpoint(spark, tmp_path):
    options = StreamOptions(str(tmp_path / "out"))
    for offset in range(3):
        append_input_file(tmp_path, "topic_messages", [message(offset, "any", offset)])
        job, table = relay(spark, tmp_path, replace(options, compact=offset == 1))
        job.run()
    assert collect_sorted_tuples(table.read()) == [(b"0",), (b"1",), (b"2",)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    with pytest.raises(ValueError, match="cannot resume"):
        relay(spark, tmp_path, replace(options, checkpoint_dir=str(tmp_path / "new")))[
            0
        ].run()
    with pytest.raises(ValueError, match="cannot resume"):
        relay(spark, tmp_path, options, name="another job")[0].run()


@pytest.mark.parametrize("unfollowed, kept", [(False, 17), (True, 10)])
def test_compacted_topic_loads_are_deleted_only_without_consumers(
    spark, tmp_path, unfollowed, kept
):
    for offset in range(17):
        append_input_file(tmp_path, "topic_messages", [message(offset, "any", offset)])
    options = StreamOptions(
        str(tmp_path / "out"), files_per_batch=1, unfollowed=unfollowed
    )
    job = StreamJob(spark, str(tmp_path), options)
    topic = job.topic("relayed")
    job.add_stage("relay", job.source("topic_messages"), topic.append)
    job.run()
    assert len(list(tmp_path.glob("out/topics/relayed/load=*"))) == kept
    assert sorted(
        int(value) for (value,) in collect_sorted_tuples(topic.read(), "msg_value")
    ) == list(range(17))
