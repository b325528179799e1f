"""Per-micro-batch ingest metrics, stored in a table that can be queried while the job runs."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns, quoted
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import Batch

_METRICS_SCHEMA = (
    "topic string, stream_name string, batch_no bigint, seconds double, batch_records_per_sec double, "
    "records bigint, value_bytes bigint, backlog bigint"
)


class BatchMetrics:
    """A metrics table for a single stream, with one row per topic in each batch.

    Args:
        topic_sizes: Total number of records (``size``) to ingest per ``topic``. For topics without a
            size, the backlog is unknown and stays null.
    """

    def __init__(
        self, spark: SparkSession, path: str, topic_sizes: DataFrame | None = None
    ):
        self._table = MergedTable(spark, path, _METRICS_SCHEMA)
        placeholder_sizes = spark.sql(
            "SELECT string(NULL) AS topic, bigint(NULL) AS size"
        )
        self._sizes = placeholder_sizes if topic_sizes is None else topic_sizes

    def record(self, records: DataFrame, batch: Batch, seconds: float) -> None:
        """Record metrics for a batch that took ``seconds`` to ingest. A replayed batch is counted only once."""
        prior_counts = (
            self.read().groupBy("topic").agg(*named_columns(earlier="sum(records)"))
        )
        volume_aggs = named_columns(
            records="count(*)",
            value_bytes="coalesce(sum(octet_length(record_value)), 0)",
        )
        df = (
            records.groupBy("topic")
            .agg(*volume_aggs)
            .join(prior_counts, "topic", "left")
            .join(self._sizes, "topic", "left")
        )
        metrics_df = df.selectExpr(
            "topic",
            f"{quoted(batch.query.name or batch.query.id)} AS stream_name",
            f"{batch.number}L AS batch_no",
            f"{seconds}D AS seconds",
            f"sum(records) OVER () / {seconds}D AS batch_records_per_sec",
            "records",
            "value_bytes",
            "size - coalesce(earlier, 0) - records AS backlog",
        )
        self._table.merge(metrics_df, batch.label)

    def read(self) -> DataFrame:
        """Return the metrics for all completed batches."""
        return self._table.read()

    def by_topic(self) -> DataFrame:
        """Return each topic's totals, throughput, and backlog after its first and last batches."""
        aggregations = named_columns(
            records="sum(records)",
            value_bytes="sum(value_bytes)",
            batches="count(*)",
            first_records="min_by(records, batch_no)",
            first_backlog="min_by(backlog, batch_no)",
            last_backlog="max_by(backlog, batch_no)",
            busy_seconds="sum(seconds)",
            records_per_sec="sum(records) / sum(seconds)",
        )
        return self.read().groupBy("topic", "stream_name").agg(*aggregations)
