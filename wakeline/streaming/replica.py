"""Streaming replication of the customer table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.customers import STATE_FIELDS, newest_states, states_from_log
from wakeline.operators.landing import DecodeOptions
from wakeline.schemas import to_ddl
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import TRIGGER_SECONDS, BatchStream
from wakeline.streaming.sinks import BatchTransform, make_merge_handler, unchanged


def customer_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table that stores each customer's latest state, with tombstones for deleted customers.

    Merges keep the latest state in source order, so stale and duplicate changes have no effect.
    """
    return MergedTable(spark, path, to_ddl(STATE_FIELDS), newest_states)


def start_replica(
    records: DataFrame,
    customers: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    decoding: DecodeOptions | None = None,
    records_of: BatchTransform = unchanged,
) -> BatchStream:
    """Apply the upserts and deletes in a stream of log records to a ``customer_table``.

    If the stream contains only references to records, ``records_of`` loads the records for each batch.
    """
    decoding = decoding or DecodeOptions()
    handler = make_merge_handler(
        customers, lambda batch_df: states_from_log(records_of(batch_df), decoding)
    )
    return BatchStream(records, checkpoint, handler, trigger_seconds)
