"""Maintain a live consumer lag table from the log and offset commit streams."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.operators.offsets import compute_partition_lags
from wakeline.schemas import PARTITION, SERIES_KEYS
from wakeline.session import few_state_partitions
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import TRIGGER_SECONDS, Batch, BatchStream
from wakeline.streaming.sinks import cached, force_evaluation


def open_lag_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the lag table, which has one row per consumer group and partition with a committed offset."""
    schema = (
        "consumer_group string, topic string, log_partition int, "
        "committed_offset bigint, end_offset bigint, consumer_lag bigint"
    )
    return MergedTable(spark, path, schema)


def start_lag_table(
    records: DataFrame,
    commits: DataFrame,
    lags: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    state_partitions: int | None = None,
) -> BatchStream:
    """Overwrite the lag table whenever either stream advances.

    Both streams feed one aggregation, which models log end offsets as commits from a null consumer group.
    The state holds one row per group and partition, and the result is independent of arrival order.
    """
    log_offsets = records.selectExpr(
        "string(NULL) AS consumer_group",
        *PARTITION,
        "log_offset AS commit_seq",
        "log_offset + 1 AS next_offset"
    )
    latest_offsets = (
        log_offsets.unionByName(commits.select(*log_offsets.columns))
        .groupBy(*SERIES_KEYS)
        .agg(*named_columns(committed_offset="max_by(next_offset, commit_seq)"))
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            force_evaluation(batch_df)
            end_offsets = batch_df.filter("consumer_group IS NULL").withColumnRenamed(
                "committed_offset", "end_offset"
            )
            lags.replace(
                compute_partition_lags(
                    batch_df.filter("consumer_group IS NOT NULL"), end_offsets
                ),
                batch.label,
            )

    with few_state_partitions(records.sparkSession, state_partitions):
        return BatchStream(
            latest_offsets, checkpoint, process_batch, trigger_seconds, "complete"
        )
