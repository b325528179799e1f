"""Tests for monitoring metrics and incident detection on small, hand-verifiable inputs."""

import pytest

from tests.support.builders import column, commit, create_df, record, sample
from tests.support.folders import at
from wakeline.operators.incidents import find_lag_episodes, find_stalls
from wakeline.operators.monitoring import check_lag, sample_offsets, with_rate
from wakeline.operators.traffic import simulate_capped_backlog, find_hot_keys
from wakeline.schemas import SERIES_KEYS


def create_samples_df(spark, start=0, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return create_df(
        spark,
        "group_samples",
        [sample(start + 30 * step, **row) for step, row in enumerate(rows)],
    )


def test_rate_treats_decrease_as_counter_reset(spark):
    rates_df = with_rate(
        create_samples_df(spark, committed_offset=[0, 600, 1200, 300, 900, 1500]),
        SERIES_KEYS,
        "committed_offset",
    )
    assert column(rates_df.sort("sample_ts"), "rate") == [
        None,
        20,
        20,
        *[pytest.approx(50 / 3)] * 3,
    ]


def test_lag_check_clamps_to_zero_after_summing(spark):
    group_samples = [
        sample(0, 0, committed_offset=12, consumer_lag=0),
        sample(0, 1, committed_offset=5, consumer_lag=5),
    ]
    topic_samples = [sample(0, partition, end_offset=10) for partition in (0, 1)]
    result = check_lag(
        create_df(spark, "group_samples", group_samples),
        create_df(spark, "topic_samples", topic_samples),
    ).first()
    assert (result.checked_lag, result.reported_lag, result.agrees) == (3, 5, False)


def test_offset_sampling_respects_interval_and_regex_filters(spark):
    records = [
        record(4, seconds=1),
        record(9, seconds=25),
        record(0, seconds=900, topic="other"),
    ]
    commits = [
        commit(1, 5, seconds=20),
        commit(2, 2, seconds=40),
        commit(3, 1, group="h"),
        commit(4, 1, topic="other"),
    ]
    samples_df = sample_offsets(
        create_df(spark, "log_records", records),
        create_df(spark, "offset_commits", commits),
        10,
        "^main$",
        "^g",
    ).sort("sample_ts")
    assert column(samples_df, "sample_ts") == [at(10), at(20), at(30), at(40)]
    assert column(samples_df, "committed_offset") == [None, 5, 5, 2]
    assert column(samples_df, "consumer_lag") == [None, 0, 5, 8]


def test_lag_episode_spans_midnight_and_stays_open(spark):
    samples_df = create_samples_df(
        spark, start=-210, consumer_lag=[11, 11, 11, 11, 10, 11, 40, 12, 40, 11]
    )
    (episode,) = find_lag_episodes(samples_df).toArrow().to_pylist()
    assert (episode["started_at"], episode["peak_at"], episode["ended_at"]) == (
        at(-60),
        at(-30),
        at(60),
    )
    assert (episode["samples"], episode["peak_lag"], episode["is_open"]) == (
        5,
        40,
        True,
    )


def test_unchanged_offset_without_lag_is_not_a_stall(spark):
    samples_df = create_samples_df(
        spark,
        committed_offset=[7] * 10 + [3],
        consumer_lag=[0] * 5 + [9, 8, 7, 6, 5, 9],
    )
    assert [
        (row.committed_offset, row.samples, row.lag_growth)
        for row in find_stalls(samples_df).collect()
    ] == [(7, 5, -4)]


def test_idle_triggers_drain_the_backlog(spark):
    arrival_seconds = [0] * 7 + [30] + [90] * 2 + [600]
    records_df = create_df(
        spark,
        "log_records",
        [record(offset, seconds=value) for offset, value in enumerate(arrival_seconds)],
    )
    triggers = simulate_capped_backlog(records_df, [2]).sort("trigger_ts").collect()
    assert [tuple(row)[2:] for row in triggers] == [
        (7, 2, 5, 3),
        (1, 2, 4, 2),
        (2, 2, 2, 1),
        (1, 1, 0, 0),
    ]


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 4500 THEN 'early' WHEN id > 298000 THEN 'low' ELSE string(id) END"
    records_df = spark.range(0, 300_000, 1, 4).selectExpr(
        "'main' AS topic", f"binary({key_expr}) AS record_key"
    )
    hot_key_counts = {
        bytes.fromhex(row.key_hex): row.estimated_records
        for row in find_hot_keys(records_df).collect()
    }
    assert hot_key_counts == {
        b"hot": pytest.approx(100_000, abs=300),
        b"early": pytest.approx(3_000, abs=300),
    }
