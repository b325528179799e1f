"""Tests for calls to the Kafka and Iceberg connectors. Both are mocked; neither connector runs here."""

import json
from unittest.mock import MagicMock, Mock

import pytest

from tests.support.builders import create_file_log, create_df, record
from wakeline.schemas import LOG_RECORD
from wakeline.sources.change_table import IcebergChangeTable
from wakeline.sources.kafka_log import KafkaLog
from wakeline.sources.log import Subscription
from wakeline.streaming.progress import ProgressStore, start_tracking
from wakeline.streaming.runner import DRAIN

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key string, value binary>>"
)


def session_with_brokers(spark, end_offsets):
    """Return a mock session whose Kafka admin client reports ``{topic: [end offset of each partition]}``."""

    def mock_admin_result(method, value):
        return Mock(**{f"{method}.return_value.get.return_value": value})

    def describe_topics(names):
        return mock_admin_result(
            "allTopicNames",
            {name: Mock(partitions=end_offsets[name].copy) for name in names},
        )

    def list_offsets(partitions):
        return mock_admin_result(
            "all",
            {
                tp: Mock(
                    **{"offset.return_value": end_offsets[tp.topic()][tp.partition()]}
                )
                for tp in partitions
            },
        )

    session = Mock(sql=spark.sql)
    kafka = session._jvm.org.apache.kafka
    kafka.common.TopicPartition = lambda topic, partition: Mock(
        topic=lambda: topic, partition=lambda: partition
    )
    admin = Mock(
        listTopics=lambda: mock_admin_result("names", set(end_offsets)),
        describeTopics=describe_topics,
        listOffsets=list_offsets,
    )
    kafka.clients.admin.AdminClient.create.return_value = admin
    return session


def test_kafka_subscription_and_columns(spark):
    session = Mock()
    reader = session.readStream.format.return_value
    reader.options.return_value.load.return_value = create_df(spark, KAFKA_SCHEMA, [])
    log = KafkaLog(session, "broker.test:9092", {"security.protocol": "SSL"})

    assert log.stream(Subscription(["a", "b"]), "unused").columns == list(LOG_RECORD)
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 50_000,
        "failOnDataLoss": False,
        "includeHeaders": True,
    }


def test_kafka_end_offsets_are_fetched_from_brokers(spark):
    session = session_with_brokers(spark, {"a": [2**32, 7], "b": [1]})
    log = KafkaLog(session, "broker.test:9092")
    assert sorted(map(tuple, log.end_offsets(["a", "gone"]).collect())) == [
        ("a", 0, 2**32),
        ("a", 1, 7),
    ]
    assert log.end_offsets().count() == 3
    assert (
        session._jvm.org.apache.kafka.clients.admin.AdminClient.create.return_value.close.call_count
        == 2
    )


def test_first_kafka_batch_reports_lag(spark, tmp_path, monkeypatch):
    log = KafkaLog(session_with_brokers(spark, {"main": [100]}), "broker.test:9092")
    monkeypatch.setattr(
        log,
        "stream",
        create_file_log(spark, tmp_path / "log", map(record, range(3))).stream,
    )
    progress = ProgressStore(spark, str(tmp_path / "progress"))
    start_tracking(
        log, Subscription(["main"]), progress, str(tmp_path / "checkpoint"), DRAIN
    ).wait()
    assert json.loads(progress.snapshots().first().commit_result_json)["totalLag"] == 97


def test_kafka_fills_in_missing_starting_offsets(spark):
    session = session_with_brokers(spark, {"a": [9, 9], "b": [9], "c": [9]})
    log = KafkaLog(session, "broker.test:9092")
    log.stream(
        Subscription(["a", "b"], '{"a": {"1": 5, "7": 1}, "c": {"0": 3}}'), "unused"
    )
    starting_offsets = session.readStream.format.return_value.options.call_args.kwargs[
        "startingOffsets"
    ]
    assert json.loads(starting_offsets) == {"a": {"0": -2, "1": 5}, "b": {"0": -2}}
    with pytest.raises(ValueError, match="not earliest, latest or an offsets document"):
        log.stream(Subscription(["a"], "newest"), "unused")


def test_iceberg_table_is_partitioned_by_day_and_append_is_idempotent():
    session, changes = MagicMock(), MagicMock()
    table = IcebergChangeTable(session, "lake.cdc.changes")
    table.ensure()
    namespace_ddl, table_ddl = (call.args[0] for call in session.sql.call_args_list)
    assert namespace_ddl == "CREATE NAMESPACE IF NOT EXISTS lake.cdc"
    assert table_ddl.endswith("USING iceberg PARTITIONED BY (days(event_ts))")

    session.table.return_value.where.return_value.isEmpty.side_effect = [True, False]
    for _ in range(2):
        table.append(changes, "batch-1")
    writer = changes.selectExpr.return_value.writeTo.return_value
    writer.option.assert_called_once_with("snapshot-property.load-id", "batch-1")
