"""Tests for offsets, consumer lag and their JSON documents on small, hand-verifiable inputs."""

import random

import pytest
from pyspark.errors import PySparkException

from tests.support.builders import column, commit, create_df, record
from wakeline.functions.documents import (
    expand_offsets,
    build_lag_reports,
    build_offsets_documents,
)
from wakeline.operators.offsets import (
    get_committed_offsets,
    get_log_extents,
    next_offsets,
    compute_partition_lags,
)


def lags(spark, commits, records):
    extents_df = get_log_extents(create_df(spark, "log_records", records))
    return compute_partition_lags(
        get_committed_offsets(create_df(spark, "offset_commits", commits)), extents_df
    )


def collect_expanded_offsets(spark, document, **options):
    offsets_df = expand_offsets(
        create_df(spark, "document string", [(document,)]), "document", **options
    )
    return [tuple(row) for row in offsets_df.collect()]


def test_next_offset_ignores_gaps_and_order(spark):
    assert column(
        next_offsets(create_df(spark, "log_records", map(record, [3, 9, 5]))),
        "next_offset",
    ) == [10]


def test_uses_last_commit_despite_lower_offset_and_earlier_timestamp(spark):
    commits = [commit(2, 40, seconds=-5), commit(1, 100), commit(1, 100)]
    result = get_committed_offsets(create_df(spark, "offset_commits", commits)).first()
    assert (result.committed_offset, result.commits) == (40, 2)


def test_lag_is_clamped_to_zero_per_partition_and_null_without_records(spark):
    commits = [
        commit(1, 12, partition=2),
        commit(2, 5, partition=10),
        commit(3, 1, group="idle", topic="gone"),
    ]
    lags_df = lags(spark, commits, [record(9, partition=2), record(9, partition=10)])
    assert column(lags_df.sort("log_partition"), "consumer_lag") == [None, 0, 5]
    assert sorted(column(build_lag_reports(lags_df), "report_json")) == [
        '{"consumerGroup":"g","totalLag":5,"partitions":{"main":{"10":5,"2":0}}}',
        '{"consumerGroup":"idle","totalLag":0,"partitions":{}}',
    ]


def test_offsets_document_round_trips(spark):
    rng = random.Random(7)
    topics = ["", "a", "A", 'q"\\\n\x01', "🙂", "～", "a.b"]
    offsets = {
        (rng.choice(topics), rng.randrange(-(2**31), 2**31)): rng.randrange(
            -(2**63), 2**63
        )
        for _ in range(80)
    }
    rows = [(*topic_partition, offset) for topic_partition, offset in offsets.items()]
    documents_df = build_offsets_documents(
        create_df(spark, "topic string, log_partition int, reached bigint", rows),
        [],
        "reached",
    )
    assert sorted(
        collect_expanded_offsets(spark, documents_df.first().offsets_json)
    ) == sorted((*row, True) for row in rows)


@pytest.mark.parametrize(
    "document",
    ['{"a":', '{"a":{"x":1}}', '{"a":{"0":1},"b":{"0":1.5}}', '{"a":{"0":1,}}'],
)
def test_invalid_document_is_flagged_or_raises_in_strict_mode(spark, document):
    assert collect_expanded_offsets(spark, document) == [(None, None, None, False)]
    with pytest.raises(PySparkException, match="invalid offsets document"):
        collect_expanded_offsets(spark, document, strict=True)


@pytest.mark.parametrize("document", [None, " ", "{}", '{"a":{}}'])
def test_empty_document_returns_no_rows_in_strict_mode(spark, document):
    assert collect_expanded_offsets(spark, document, strict=True) == []
