"""Tests for the ingest pipeline under crashes, restarts and time limits."""

import json
import os
import re
import shutil
import threading
import time
from dataclasses import replace
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support.builders import (
    column,
    create_file_log,
    uncommit_last_batch,
    create_df,
    get_physical_plan,
    record,
    update,
)
from tests.support.folders import at, write_tables
from wakeline.jobs.workspace import Workspace
from wakeline.operators.audit import audit_batches
from wakeline.operators.landing import DecodeOptions
from wakeline.sources.files import Folder
from wakeline.sources.log import Subscription
from wakeline.sources.log_dump import LogDump
from wakeline.streaming import progress
from wakeline.streaming.ingest import IngestPipeline
from wakeline.streaming.metrics import BatchMetrics
from wakeline.streaming.runner import DRAIN, BatchStream


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a pipeline over four records in two batches, with one record several days late.

    The clock advances by one second per call.
    """
    records = [
        record(offset, update(seconds=seconds))
        for offset, seconds in enumerate([0, 1, -300_000, 3])
    ]
    ticks = count(100)
    return IngestPipeline(
        create_file_log(spark, tmp_path / "log", records, segment_records=2),
        Workspace(spark, "test").change_table(),
        str(tmp_path / "checkpoint"),
        progress.ProgressStore(spark, str(tmp_path / "progress"), "g"),
        Subscription(max_records_per_batch=2),
        clock=lambda: at(next(ticks)),
    )


def assert_ingested_exactly_once(pipeline):
    assert sorted(column(pipeline.table.read(), "kafka_offset")) == [0, 1, 2, 3]
    assert column(pipeline.progress.commits().sort("commit_seq"), "next_offset") == [
        2,
        4,
    ]
    assert column(
        audit_batches(pipeline.table.read(), pipeline.progress.snapshots()), "verdict"
    ) == ["ok", "ok"]


@pytest.mark.parametrize("needs_caching", [True, False])
def test_each_batch_is_timestamped_appended_committed_and_audited(
    ingest, caplog, needs_caching
):
    caplog.set_level("INFO", "wakeline")
    ingest.log.needs_caching = needs_caching
    assert ingest.start(DRAIN).wait() == 2
    assert (
        column(ingest.table.read().sort("kafka_offset"), "iceberg_written_at")
        == [at(100)] * 2 + [at(102)] * 2
    )

    first, second = ingest.progress.snapshots().sort("file_name").collect()
    assert re.fullmatch(r"1741910501000-[0-9a-f]{32}\.json", first.file_name)
    assert tuple(first)[1:] == (
        "g",
        '{"main":{"0":2}}',
        '{"consumerGroup":"g","totalLag":2,"partitions":{"main":{"0":2}}}',
        "2025-03-14T00:01:41.000000+00:00",
    )
    assert json.loads(second.commit_result_json)["totalLag"] == 0
    assert [
        (row.records, row.partitions) for row in ingest.progress.batches().collect()
    ] == [(2, 1), (2, 1)]
    assert "g committed batch 0: 2 rows in 1 partitions, lag 2" in caplog.messages


@pytest.mark.parametrize(
    "step",
    ["append_once", "append_snapshots"],
    ids=["before commit", "before snapshot"],
)
def test_crash_during_batch_creates_no_duplicates(ingest, monkeypatch, step):
    def crash(*args):
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(progress, step, crash)
        ingest.start(DRAIN).wait()
    assert ingest.table.read().count() == 2
    assert ingest.start(DRAIN).wait() == 2
    assert_ingested_exactly_once(ingest)


def test_restart_completes_interrupted_progress_rename(ingest, monkeypatch):
    original_move = Folder.move

    def interrupt_commit_move(folder, name, new_name):
        if not folder.path.endswith("commits"):
            return original_move(folder, name, new_name)
        source, target = (
            (folder / path).removeprefix("file:") for path in (name, new_name)
        )
        shutil.copytree(source, target, ignore=shutil.ignore_patterns("*part-*"))
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "move", interrupt_commit_move)
        ingest.start(DRAIN).wait()
    ingest.start(DRAIN).wait()
    assert_ingested_exactly_once(ingest)


def test_commit_order_is_preserved_when_clock_runs_backwards(ingest, tmp_path):
    ticks = count(100, -1)
    for checkpoint in ("first", "second"):
        replace(
            ingest, checkpoint=str(tmp_path / checkpoint), clock=lambda: at(next(ticks))
        ).start(DRAIN).wait()
    assert column(ingest.progress.commits().sort("commit_seq"), "next_offset") == [
        2,
        4,
        2,
        4,
    ]


def test_unknown_lag_is_not_reported_as_zero(ingest, monkeypatch):
    empty_offsets_df = ingest.log.end_offsets().limit(0)
    monkeypatch.setattr(ingest.log, "end_offsets", lambda topics: empty_offsets_df)
    stream = replace(ingest, name="watched").start()
    stream.stop()
    assert stream.query.lastProgress.name == "watched"
    report = json.loads(ingest.progress.snapshots().first().commit_result_json)
    assert report == {"consumerGroup": "g", "partitions": {"main": {"0": None}}}


def test_crash_after_batch_creates_no_duplicates(ingest):
    ingest.start(DRAIN).wait()
    uncommit_last_batch(ingest.checkpoint)
    assert [ingest.start(DRAIN).wait() for _ in range(2)] == [1, 0]
    assert_ingested_exactly_once(ingest)


def test_metrics_are_readable_while_streaming_and_count_replayed_batch_once(
    spark, ingest, tmp_path
):
    metrics = BatchMetrics(spark, str(tmp_path / "metrics"))
    pipeline = replace(ingest, progress=None, metrics=metrics)
    stream = pipeline.start(trigger_seconds=0)
    stream.query.processAllAvailable()
    assert stream.query.isActive and column(metrics.read(), "backlog") == [None, None]
    stream.stop()
    uncommit_last_batch(ingest.checkpoint)
    assert pipeline.start(DRAIN).wait() == 1 and column(metrics.read(), "records") == [
        2,
        2,
    ]


def test_stream_with_new_checkpoint_preserves_existing_rows(ingest, tmp_path):
    for checkpoint in ("first", "second"):
        replace(ingest, checkpoint=str(tmp_path / checkpoint), progress=None).start(
            DRAIN
        ).wait()
    assert ingest.table.read().count() == 8


def test_strict_ingest_fails_on_corrupt_value_without_committing_it(spark, ingest):
    # Inject a synthetic truncated payload.
    ingest.log.restore(
        create_df(spark, "log_records", [record(4, b"\x12\x05")]), "corrupt"
    )
    with pytest.raises(PySparkException, match="at offset 4"):
        replace(ingest, decoding=DecodeOptions(strict=True)).start(DRAIN).wait()
    assert_ingested_exactly_once(ingest)


def test_time_limit_stops_between_batches_and_next_run_resumes(spark, tmp_path):
    log = create_file_log(
        spark, tmp_path / "log", map(record, range(4)), segment_records=1
    )
    checkpoint = str(tmp_path / "checkpoint")
    events = []

    def process_batch(batch_df, batch):
        events.append(("begin", batch.number))
        time.sleep(0.4)
        events.append(("end", batch_df.first().log_offset))

    records_df = log.stream(Subscription(max_records_per_batch=1), checkpoint)
    batch_counts = [
        BatchStream(records_df, checkpoint, process_batch, trigger_seconds=0).wait(
            run_seconds=0.1
        )
        for _ in range(5)
    ]
    assert batch_counts == [1, 1, 1, 1, 0]
    assert events == [
        (phase, batch_id) for batch_id in range(4) for phase in ("begin", "end")
    ]


@pytest.fixture
def backlog(spark, tmp_path):
    """Return a pipeline over a log dump of four two-record batches; the third has the lowest offsets."""
    folder = write_tables(
        tmp_path,
        log_records=[record(offset, update()) for offset in (2, 3, 4, 5, 0, 1, 6, 7)],
    )
    return IngestPipeline(
        LogDump(spark, f"{folder}/log_records.parquet"),
        Workspace(spark, "test").change_table(),
        str(tmp_path / "checkpoint"),
        progress.ProgressStore(spark, str(tmp_path / "progress")),
        Subscription(max_records_per_batch=2),
    )


def assert_backlog_ingested(
    pipeline, offsets=(2, 3, 4, 5, 0, 1, 6, 7), marks=(4, 6, 6, 8)
):
    ingested_df = pipeline.table.read()
    assert column(
        ingested_df.sort("iceberg_written_at", "kafka_offset"), "kafka_offset"
    ) == list(offsets)
    assert column(
        pipeline.progress.commits().sort("commit_seq"), "next_offset"
    ) == list(marks)
    assert (
        len(set(column(ingested_df, "iceberg_written_at")))
        == pipeline.progress.snapshots().count()
        == 4
    )


def test_backlog_is_written_concurrently_without_reading_previous_commits(
    backlog, monkeypatch
):
    original_write = backlog.table.write_draft
    barrier = threading.Barrier(3, timeout=120)

    def write_after_barrier(changes, load_id):
        barrier.wait()
        return original_write(changes, load_id)

    with monkeypatch.context() as patched:
        patched.setattr(
            backlog.table, "write_draft", Mock(side_effect=write_after_barrier)
        )
        patched.setattr(backlog.progress, "commits", Mock())
        assert backlog.start(DRAIN).wait() == 4
        assert (
            backlog.table.write_draft.call_count,
            backlog.progress.commits.call_count,
        ) == (3, 0)
    assert_backlog_ingested(backlog)


def test_batches_staged_before_crash_stay_hidden_and_are_ingested_once(
    backlog, monkeypatch
):
    original_append = progress.append_once

    def crash_in_second_batch(commits, folder, label):
        if label.endswith("1"):
            raise ConnectionError("made up for the test")
        original_append(commits, folder, label)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(progress, "append_once", crash_in_second_batch)
        backlog.start(DRAIN).wait()
    assert sorted(column(backlog.table.read(), "kafka_offset")) == [2, 3, 4, 5]
    assert backlog.start(DRAIN).wait() == 3
    assert_backlog_ingested(backlog)


def test_out_of_order_batches_are_ingested_once(backlog, tmp_path):
    backlog.log.stream(backlog.subscription, backlog.checkpoint)
    for age, batch_id in enumerate([3, 1, 2, 0]):
        (file,) = tmp_path.glob(f"checkpoint/batches/batch={batch_id}/part-*")
        os.utime(file, (time.time() - 10 * age,) * 2)
    assert backlog.start(DRAIN).wait() == 4
    assert_backlog_ingested(
        backlog, offsets=(2, 3, 0, 1, 4, 5, 6, 7), marks=(4, 4, 6, 8)
    )


def test_batch_offset_range_is_pushed_down_to_scan(backlog):
    log = backlog.log
    subscription = backlog.subscription
    checkpoint = backlog.checkpoint
    log.stream(subscription, checkpoint)
    records_df = log.records_of(
        log.planned_batch(1, checkpoint), subscription, checkpoint
    )
    assert column(records_df, "log_offset") == [4, 5]
    assert (
        "GreaterThanOrEqual(log_offset,4),LessThanOrEqual(log_offset,5)"
        in get_physical_plan(records_df)
    )
