"""Deduplication of records resent by a producer, before they reach the change table.

``dropDuplicatesWithinWatermark`` keeps an arbitrary duplicate and drops late records. This module tracks
digests in a state table instead, so it keeps the lowest offset and drops only duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import digest, named_columns
from wakeline.functions.times import MICROS_PER_SECOND
from wakeline.operators.offsets import RETENTION_SECONDS
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr
from wakeline.schemas import PARTITION, RECORD_KEYS
from wakeline.sources.file_log import FileLog
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import TRIGGER_SECONDS, Batch, BatchStream
from wakeline.streaming.sinks import cached, force_evaluation

_DEDUP_KEYS = (*PARTITION, "content")


def open_dedup_state_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the state table of the latest log timestamp, in microseconds, per partition and key/value digest.

    Files are sorted by timestamp, so reads can skip row groups and pages older than the retention window.
    """
    schema = "topic string, log_partition int, content binary, micros bigint"
    return MergedTable(
        spark,
        path,
        schema,
        lambda state_df: _get_last_seen(state_df).sortWithinPartitions("micros"),
    )


def compute_fingerprints(records: DataFrame) -> DataFrame:
    """Return the position, log timestamp and key/value digest of each record with a non-empty value."""
    key_length_expr = "binary(coalesce(octet_length(record_key), -1) || ':')"
    digest_expr = digest(
        f"concat({key_length_expr}, coalesce(record_key, X''), record_value)"
    )
    return records.filter("octet_length(record_value) > 0").selectExpr(
        *RECORD_KEYS, f"{digest_expr} AS content", "unix_micros(log_ts) AS micros"
    )


def find_duplicate_positions(
    fingerprints_df: DataFrame,
    seen: DataFrame,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Return positions that duplicate an earlier offset, in this batch or ``seen``, within the retention window."""
    retention_micros = retention_seconds * MICROS_PER_SECOND
    min_micros = fingerprints_df.selectExpr("coalesce(min(micros), 0)").first()[0]
    keys_df = fingerprints_df.select(*_DEDUP_KEYS).distinct()
    matched_df = seen.filter(f"micros >= {min_micros - retention_micros}L").join(
        keys_df, list(_DEDUP_KEYS), "semi"
    )
    last_seen_df = _get_last_seen(matched_df).withColumnRenamed("micros", "seen_at")
    offset_ordering = ChunkedOrdering(
        _DEDUP_KEYS, ["log_offset"], integer_chunk_expr("log_offset")
    )
    batch_df = offset_ordering.scan(
        fingerprints_df, sent_at=RunningAggregate("max", "micros", inclusive=False)
    )
    return (
        join_totals(batch_df, last_seen_df, _DEDUP_KEYS, "left")
        .filter(f"greatest(sent_at, seen_at) >= micros - {retention_micros}")
        .select(*RECORD_KEYS)
    )


def start_dropping_resends(
    records: DataFrame,
    output: FileLog,
    seen: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    retention_seconds: int = RETENTION_SECONDS,
) -> BatchStream:
    """Deduplicate a stream into another log. Each input partition must arrive in offset order.

    Records are written unsorted, so the output is ordered by offset across batches but not within a batch.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(compute_fingerprints(batch_df)) as fingerprints_df:
            # Write the output first: once a batch is in `seen`, a replay would flag its own records as duplicates.
            if not output.has(batch.label):
                with cached(
                    find_duplicate_positions(
                        fingerprints_df, seen.read_uncombined(), retention_seconds
                    )
                ) as duplicates_df:
                    # Materialize the duplicates so Spark knows their size and can use a broadcast join if they fit.
                    force_evaluation(duplicates_df)
                    output.restore(
                        batch_df.join(duplicates_df, list(RECORD_KEYS), "anti"),
                        batch.label,
                        sort=False,
                    )
            seen.merge(fingerprints_df.drop("log_offset"), batch.label)

    return BatchStream(records, checkpoint, process_batch, trigger_seconds)


def _get_last_seen(seen: DataFrame) -> DataFrame:
    return seen.groupBy(*_DEDUP_KEYS).agg(*named_columns(micros="max(micros)"))
