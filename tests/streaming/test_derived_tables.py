"""Tests for streaming derived tables with late data, restarts and one replay of every batch."""

from functools import partial

import pytest

from tests.support.builders import (
    column,
    commit,
    uncommit_last_batch,
    create_df,
    record,
    sample,
    update,
)
from tests.support.compare import collect_rows
from tests.support.folders import at
from wakeline.operators.customers import live_customers
from wakeline.operators.traffic import bursts
from wakeline.schemas import TABLES, to_ddl
from wakeline.sources.file_log import FileLog
from wakeline.streaming import activity, alerts, lag, replica, resends
from wakeline.streaming.runner import DRAIN

WEEK = 7 * 86_400


class StreamFeeder:
    """Write test data to streaming source directories one batch at a time."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, path
        self.table = str(path / "table")
        self.checkpoint = str(path / "checkpoint")

    def stream(self, name="log_records"):
        (self.path / name).mkdir()
        return self.spark.readStream.schema(to_ddl(TABLES[name])).parquet(
            str(self.path / name)
        )

    def send(self, start_stream, rows, name="log_records"):
        """Process the rows as one batch in a new run, simulate a crash before its commit, and replay it."""
        create_df(self.spark, name, rows).coalesce(1).write.mode("append").parquet(
            str(self.path / name)
        )
        start_stream(self.checkpoint, DRAIN).wait()
        uncommit_last_batch(self.checkpoint)
        assert start_stream(self.checkpoint, DRAIN).wait() == 1


@pytest.fixture
def feed(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamFeeder(spark, tmp_path)


def test_late_change_does_not_overwrite_newer_update_or_delete(spark, feed):
    customers = replica.customer_table(spark, feed.table)
    start_stream = partial(replica.start_replica, feed.stream(), customers)

    def get_statuses():
        return {
            row.customer_id: row.status
            for row in live_customers(customers.read()).collect()
        }

    feed.send(
        start_stream,
        [record(0, update("a", 5, status="new")), record(1, update("b", 5, op="d"))],
    )
    assert get_statuses() == {"a": "new"}
    stale_records = [
        record(2, update("a", 4, status="old")),
        record(3, update("b", 4, status="old")),
    ]
    feed.send(
        start_stream,
        [*stale_records, record(4, update("c", 1, status="first")), record(5, None)],
    )
    assert get_statuses() == {"a": "new", "c": "first"}


@pytest.mark.parametrize("fan_in", [16, 2], ids=["as a version of its own", "folded"])
def test_late_change_updates_its_event_time_window(spark, feed, fan_in):
    counts = activity.window_counts_table(spark, feed.table)
    counts.fan_in = fan_in
    start_stream = partial(activity.start_window_counts, feed.stream(), counts)
    feed.send(
        start_stream,
        [record(0, update(seconds=299)), record(1, update(seconds=WEEK), seconds=WEEK)],
    )
    feed.send(start_stream, [record(2, update(op="d"), seconds=WEEK + 1)])
    windows = counts.read().sort("window_start").collect()
    assert [(row.changes, row.deletes, row.max_delay_ms) for row in windows] == [
        (2, 1, WEEK * 1000 + 1000),
        (1, 0, 0),
    ]


def test_late_record_merges_two_bursts(spark, feed):
    table = activity.key_activity_table(spark, feed.table)
    start_stream = partial(activity.start_key_activity, feed.stream(), table)
    feed.send(
        start_stream,
        [
            record(n, seconds=seconds, key=b"k")
            for n, seconds in enumerate([-30, -30, -1, 59, 60, 119])
        ],
    )
    assert column(bursts(table.read()), "records") == [3, 3]
    feed.send(start_stream, [record(6, seconds=20, key=b"k")])
    assert column(bursts(table.read()), "records") == [7]


def test_deduplicates_resends_within_retention_period(spark, feed, tmp_path):
    output = FileLog(spark, str(tmp_path / "output"))
    start_stream = partial(
        resends.start_dropping_resends,
        feed.stream(),
        output,
        resends.open_dedup_state_table(spark, feed.table),
    )
    feed.send(
        start_stream,
        [record(0, b"a"), record(1, b"b"), record(2, b"a", seconds=-9), record(3, b"")],
    )
    later_records = [
        record(4, b"a", WEEK),
        record(5, b"b", WEEK + 1),
        record(6, b"a", key=b""),
        record(7, b""),
    ]
    feed.send(start_stream, [*later_records, record(8, b"a", partition=1)])
    assert sorted(column(output.read(), "log_offset")) == [0, 1, 3, 5, 6, 7, 8]


def test_dedup_state_files_are_sorted_by_timestamp(spark, feed):
    state_table = resends.open_dedup_state_table(spark, feed.table)
    records_df = create_df(
        spark,
        "log_records",
        [record(n, bytes([n]), seconds=n * 37 % 101) for n in range(100)],
    )
    state_table.merge(
        resends.compute_fingerprints(records_df).drop("log_offset"), "first"
    )
    micros_by_file = [
        column(spark.read.parquet(file), "micros")
        for file in state_table.read().inputFiles()
    ]
    assert sum(map(len, micros_by_file)) == 100 and micros_by_file == [
        sorted(micros) for micros in micros_by_file
    ]


def test_lag_updates_on_new_records_or_commits(spark, feed):
    lag_table = lag.open_lag_table(spark, feed.table)
    start_stream = partial(
        lag.start_lag_table, feed.stream(), feed.stream("offset_commits"), lag_table
    )
    for name, rows, expected in (
        ("offset_commits", [commit(2, 4)], None),
        ("log_records", [record(9)], 6),
        ("offset_commits", [commit(1, 9), commit(3, 2)], 8),
    ):
        feed.send(start_stream, rows, name)
        assert column(lag_table.read(), "consumer_lag") == [expected]


def test_alert_fires_once_and_resolves_in_later_run(spark, feed):
    table = alerts.open_notices_table(spark, feed.table)
    start_stream = partial(
        alerts.start_alerts,
        alerts.filter_alert_samples(feed.stream("group_samples")),
        table,
    )
    for lags in (
        {0: 10, 1: 11, 2: 3},
        {1: 11, 3: 50, 4: None},
        {5: 2, 6: 10, 7: 0, 8: 12, 9: -1},
    ):
        feed.send(
            start_stream,
            [sample(seconds, consumer_lag=value) for seconds, value in lags.items()]
            * 2,
            "group_samples",
        )
    notices = [
        (row["sample_ts"], row["notice"], row["firing_since"])
        for row in collect_rows(table.read())
    ]
    assert sorted(notices) == [
        (at(1), "firing", at(1)),
        (at(5), "resolved", at(1)),
        (at(8), "firing", at(8)),
        (at(9), "resolved", at(8)),
    ]
