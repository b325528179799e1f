"""Tests for publishing to the file log and streaming from it."""

import pytest

from tests.support.builders import column, create_file_log, create_df, record
from wakeline.sources.file_log import FileLog
from wakeline.sources.files import Folder
from wakeline.sources.log import (
    DeliveryReport,
    OutgoingRecords,
    Subscription,
    publish_with_report,
)
from wakeline.streaming.runner import DRAIN, BatchStream


def drain(log, checkpoint, **subscription):
    """Consume all available records and return the (topic, partition, offset) tuples of each batch."""
    batches = []

    def collect_positions(batch_df, batch):
        batches.append(
            [
                (row.topic, row.log_partition, row.log_offset)
                for row in batch_df.collect()
            ]
        )

    BatchStream(
        log.stream(Subscription(**subscription), str(checkpoint)),
        str(checkpoint),
        collect_positions,
        DRAIN,
    ).wait()
    return batches


def delivered(log, checkpoint, **subscription):
    return sorted(
        position
        for batch in drain(log, checkpoint, **subscription)
        for position in batch
    )


def make_outgoing(spark, count, topic="main"):
    df = spark.range(count).selectExpr(
        "id",
        f"'{topic}' AS topic",
        "string(nullif(id % 5, 0)) AS record_key",
        "timestamp_seconds(id) AS log_ts",
    )
    return OutgoingRecords(
        df,
        ["id"],
        "id div 7",
        lambda pending_df: pending_df.selectExpr(
            "*", "string(id) record_value", "NULL headers"
        ),
    )


@pytest.mark.parametrize(
    "offsets",
    [range(60), [*range(30), *range(2**40, 2**40 + 30)]],
    ids=["dense", "sparse"],
)
def test_batches_respect_size_limit_and_offset_order(spark, tmp_path, offsets):
    records = [
        record(offset, partition=partition)
        for partition in (0, 1)
        for offset in reversed(offsets)
    ]
    batches = drain(
        create_file_log(spark, tmp_path / "log", records, 10),
        tmp_path / "checkpoint",
        max_records_per_batch=35,
    )
    assert all(0 < len(batch) <= 35 for batch in batches)
    for partition in (0, 1):
        assert [
            offset
            for batch in batches
            for _, log_partition, offset in sorted(batch)
            if log_partition == partition
        ] == list(offsets)


def test_rejects_batch_limit_below_segment_size(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot hold a segment"):
        FileLog(spark, str(tmp_path), 100).stream(
            Subscription(max_records_per_batch=99), str(tmp_path)
        )


def test_reader_uses_writer_segment_size(spark, tmp_path):
    create_file_log(spark, tmp_path / "log", map(record, range(60)), segment_records=20)
    reader = FileLog(spark, str(tmp_path / "log"), segment_records=1)
    assert (
        max(map(len, drain(reader, tmp_path / "checkpoint", max_records_per_batch=30)))
        <= 30
    )
    with pytest.raises(ValueError, match="cannot hold a segment of 20"):
        reader.stream(Subscription(max_records_per_batch=19), str(tmp_path))


def test_stream_uses_starting_offsets_then_resumes_from_checkpoint(spark, tmp_path):
    log = create_file_log(
        spark,
        tmp_path / "log",
        [record(3), record(9), record(4, partition=1), record(0, topic="Main")],
    )
    offsets_json = '{"main": {"0": 5, "7": 1}, "Main": {"0": 100}}'
    assert delivered(log, tmp_path / "a", starting_offsets=offsets_json) == [
        ("main", 0, 9),
        ("main", 1, 4),
    ]
    assert delivered(log, tmp_path / "b", starting_offsets="latest") == []
    assert delivered(log, tmp_path / "c", topics=["Main"]) == [("Main", 0, 0)]

    log.restore(
        create_df(spark, "log_records", [record(10), record(1, topic="Main")]), "more"
    )
    assert delivered(log, tmp_path / "a", starting_offsets="earliest") == [
        ("main", 0, 10)
    ]
    assert delivered(log, tmp_path / "b", starting_offsets="latest") == [
        ("Main", 0, 1),
        ("main", 0, 10),
    ]
    assert delivered(
        log, tmp_path / "c", topics=["Main"], starting_offsets="latest"
    ) == [("Main", 0, 1)]


def test_rejects_invalid_starting_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="not earliest, latest or an offsets document"):
        FileLog(spark, str(tmp_path)).stream(
            Subscription(starting_offsets="newest"), str(tmp_path)
        )


def test_publish_assigns_contiguous_offsets_per_partition_in_send_order(
    spark, tmp_path
):
    log = FileLog(spark, str(tmp_path), segment_records=20, new_topic_partitions=3)
    assert log.publish(make_outgoing(spark, 50), "first") == 50
    assert log.publish(make_outgoing(spark, 4, topic="other"), "second") == 4
    assert log.publish(make_outgoing(spark, 30), "third") == 30

    end_offsets = {
        (row.topic, row.log_partition): row.end_offset
        for row in log.end_offsets().collect()
    }
    assert sum(end_offsets.values()) == 84
    for partition in range(3):
        partition_filter = f"topic = 'main' AND log_partition = {partition}"
        assert sorted(
            column(log.read().filter(partition_filter), "log_offset")
        ) == list(range(end_offsets["main", partition]))
        sent_ids = [
            int(value)
            for value in column(
                log.read("third").filter(partition_filter).sort("log_offset"),
                "record_value",
            )
        ]
        assert sent_ids == sorted(sent_ids)
    keyed_df = log.read().filter("topic = 'main' AND record_key IS NOT NULL")
    assert keyed_df.select("record_key", "log_partition").distinct().count() == 4


def test_key_partitioning_is_stable_when_first_publish_leaves_empty_partitions(
    spark, tmp_path
):
    log = FileLog(spark, str(tmp_path), new_topic_partitions=8)
    log.publish(make_outgoing(spark, 2), "few")
    log.publish(make_outgoing(spark, 400), "many")
    assert log.read().select("log_partition").distinct().count() == 8
    assert (
        log.read()
        .filter("string(record_key) = '1'")
        .select("log_partition")
        .distinct()
        .count()
        == 1
    )


def test_publish_is_idempotent(spark, tmp_path):
    log = FileLog(spark, str(tmp_path))
    reports = [
        publish_with_report(log, make_outgoing(spark, 9), "once", planned=9)
        for _ in range(2)
    ]
    assert [(report.sent, report.failed) for report in reports] == [(9, 0), (9, 0)]
    assert log.read().count() == 9


def test_throughput_is_zero_when_duration_is_zero():
    assert (
        DeliveryReport(10, 0, 4.0).throughput,
        DeliveryReport(1, 0, 0.0).throughput,
    ) == (2.5, 0.0)


def test_published_records_stream_in_offset_order(spark, tmp_path, as_if_large):
    log = FileLog(
        spark, str(tmp_path / "log"), segment_records=10, new_topic_partitions=2
    )
    log.publish(make_outgoing(spark, 120), "load")
    batches = drain(log, tmp_path / "checkpoint", max_records_per_batch=30)
    for partition in (0, 1):
        offsets = [
            offset
            for batch in batches
            for _, log_partition, offset in sorted(batch)
            if log_partition == partition
        ]
        assert offsets and offsets == list(range(len(offsets)))


def test_unsorted_restore_marks_log_as_unordered(spark, tmp_path):
    log = create_file_log(spark, tmp_path, [record(0)])
    assert log.is_ordered
    log.restore(
        create_df(spark, "log_records", [record(7), record(2)]), "more", sort=False
    )
    assert not FileLog(spark, str(tmp_path)).is_ordered
    assert column(log.end_offsets(), "end_offset") == [8]


def test_fails_before_publishing_when_storage_ignores_mtime_updates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Folder, "set_modified_millis", lambda folder, name, millis: None
    )
    with pytest.raises(OSError, match="cannot keep rows in order"):
        create_file_log(spark, tmp_path, [record(0), record(1)], segment_records=1)
    assert FileLog(spark, str(tmp_path)).read().isEmpty()
