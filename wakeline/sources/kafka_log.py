"""A Kafka-backed log using Spark's connector (``spark-sql-kafka-0-10`` must be on the classpath)."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.documents import read_offsets
from wakeline.schemas import PARTITION
from wakeline.sources.log import OutgoingRecords, Subscription, WritableLog
from wakeline.sources.subscriptions import parse_start_offsets

# Producer defaults: wait for all in-sync replicas, compress, and give a batch 20 ms to fill.
PRODUCER_DEFAULTS = {"acks": "all", "compression.type": "lz4", "linger.ms": "20"}

# The connector's sentinel for "earliest" in the startingOffsets JSON.
_EARLIEST_OFFSET = -2


class KafkaLog(WritableLog):
    """A log backed by the topics of a single Kafka cluster.

    Args:
        client_settings: Additional Kafka client settings, such as those for authentication.
    """

    needs_caching = True

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        client_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._client_settings = {
            "bootstrap.servers": bootstrap_servers,
            **(client_settings or {}),
        }

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream the subscribed records, skipping expired offsets instead of failing.

        As with ``FileLog``, a partition missing from the starting offsets JSON is read from its earliest offset.
        """
        topic_options = (
            {"subscribe": ",".join(subscription.topics)}
            if subscription.topics
            else {"subscribePattern": ".*"}
        )
        reader = self.spark.readStream.format("kafka").options(
            **_add_kafka_prefix(self._client_settings),
            **topic_options,
            startingOffsets=self._whole_start(subscription),
            maxOffsetsPerTrigger=subscription.max_records_per_batch,
            failOnDataLoss=False,
            includeHeaders=True,
        )
        return reader.load().selectExpr(
            "topic",
            "partition AS log_partition",
            "offset AS log_offset",
            "timestamp AS log_ts",
            "timestampType AS timestamp_type",
            "key AS record_key",
            "value AS record_value",
            "headers",
        )

    def end_offsets(self, topics: Sequence[str] = ()) -> DataFrame:
        """Fetch the current end offset of each topic partition from the brokers."""
        offsets = read_offsets(self.spark, json.dumps(self._broker_ends(topics)))
        return offsets.filter("is_valid").selectExpr(
            *PARTITION, "next_offset AS end_offset"
        )

    def publish(self, outgoing: OutgoingRecords, label: str) -> int:
        """Publish records with at-least-once delivery and return the record count. The brokers assign offsets.

        Tasks produce concurrently, so send order is only guaranteed within a task.
        """
        records = outgoing.encode(
            outgoing.rows.sortWithinPartitions(*map(F.expr, outgoing.order))
        ).selectExpr(
            "topic", "binary(record_key) AS key", "record_value AS value", "headers"
        )
        producer_options = _add_kafka_prefix(
            {**PRODUCER_DEFAULTS, **self._client_settings}
        )
        records.write.format("kafka").options(**producer_options).mode("append").save()
        return outgoing.rows.count()

    def _whole_start(self, subscription: Subscription) -> str:
        """Build the ``startingOffsets`` option, whose JSON form must list exactly the subscribed partitions."""
        starting_offsets = subscription.starting_offsets
        if starting_offsets in ("earliest", "latest"):
            return starting_offsets
        explicit_offsets = {
            (row.topic, row.log_partition): row.next_offset
            for row in parse_start_offsets(self.spark, starting_offsets).collect()
        }
        return json.dumps(
            {
                topic: {
                    partition: explicit_offsets.get(
                        (topic, partition), _EARLIEST_OFFSET
                    )
                    for partition in end_offsets
                }
                for topic, end_offsets in self._broker_ends(subscription.topics).items()
            }
        )

    def _broker_ends(self, topics: Sequence[str]) -> dict[str, dict[int, int]]:
        """Fetch each partition's end offset using the Kafka admin client bundled with the connector."""
        kafka = self.spark._jvm.org.apache.kafka
        end_offsets = {}
        with closing(
            kafka.clients.admin.AdminClient.create(self._client_settings)
        ) as admin:
            topic_names = [
                name
                for name in admin.listTopics().names().get()
                if not topics or name in topics
            ]
            latest_spec = kafka.clients.admin.OffsetSpec.latest()
            topic_partition_cls = kafka.common.TopicPartition
            offset_specs = {
                topic_partition_cls(name, partition): latest_spec
                for name, description in admin.describeTopics(topic_names)
                .allTopicNames()
                .get()
                .items()
                for partition in range(len(description.partitions()))
            }
            for topic_partition, offset_info in (
                admin.listOffsets(offset_specs).all().get().items()
            ):
                end_offsets.setdefault(topic_partition.topic(), {})[
                    topic_partition.partition()
                ] = offset_info.offset()
        return end_offsets


def _add_kafka_prefix(settings: Mapping[str, str]) -> dict[str, str]:
    return {f"kafka.{name}": value for name, value in settings.items()}
