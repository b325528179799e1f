"""Streaming views of change activity: counts per source table and bursts per key.

Neither uses a watermark, because change events can arrive days late and must not be dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.functions.times import millis_between, period_start
from wakeline.operators.landing import DecodeOptions, land
from wakeline.operators.traffic import (
    BURST_PAUSE_SECONDS,
    KEY_ACTIVITY_SCHEMA,
    combine_activity,
    aggregate_key_activity,
)
from wakeline.schemas import to_ddl
from wakeline.session import few_state_partitions
from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import TRIGGER_SECONDS, BatchStream
from wakeline.streaming.sinks import BatchTransform, make_merge_handler, unchanged

_WINDOW_FIELDS = {"window_start": "timestamp", "source_table": "string"}
_WINDOW_MEASURES = {
    "changes": "count(*)",
    "creates": "count_if(op IN ('c', 'r'))",
    "updates": "count_if(op = 'u')",
    "deletes": "count_if(op = 'd')",
    "others": "count_if(op IS NULL OR op NOT IN ('c', 'r', 'u', 'd'))",
    "max_delay_ms": f"max({millis_between('event_ts', 'kafka_timestamp')})",
}


def window_counts_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the window counts table. Measures never decrease, so a window's maximum values are its latest."""

    def get_latest_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_WINDOW_FIELDS).agg(
            *named_columns(**{name: f"max({name})" for name in _WINDOW_MEASURES})
        )

    return MergedTable(
        spark,
        path,
        to_ddl({**_WINDOW_FIELDS, **dict.fromkeys(_WINDOW_MEASURES, "bigint")}),
        get_latest_counts,
    )


def start_window_counts(
    records: DataFrame,
    counts: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    window_seconds: int = 300,
    decoding: DecodeOptions | None = None,
    state_partitions: int | None = None,
) -> BatchStream:
    """Count changes per event-time window and source table, upserting the windows updated by each batch.

    The state holds one row per window and source table, regardless of traffic volume.
    """
    counts_df = (
        land(records, decoding, ["op", "source_table", "event_ts"])
        .filter("event_ts IS NOT NULL")
        .groupBy(
            *named_columns(window_start=period_start("event_ts", window_seconds)),
            "source_table",
        )
        .agg(*named_columns(**_WINDOW_MEASURES))
    )
    with few_state_partitions(records.sparkSession, state_partitions):
        return BatchStream(
            counts_df, checkpoint, make_merge_handler(counts), trigger_seconds, "update"
        )


def key_activity_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of activity per key and period, from which ``traffic.bursts`` derives bursts."""
    return MergedTable(spark, path, KEY_ACTIVITY_SCHEMA, combine_activity)


def start_key_activity(
    records: DataFrame,
    activity: MergedTable,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    pause_seconds: int = BURST_PAUSE_SECONDS,
    records_of: BatchTransform = unchanged,
) -> BatchStream:
    """Aggregate each batch, or the records that ``records_of`` returns for it, into a ``key_activity_table``.

    Session windows without a watermark would retain every burst and re-emit it on each trigger. Activity is
    additive, so a batch's cost depends only on its size, and a late record can still merge two bursts.
    """
    process_batch = make_merge_handler(
        activity, lambda df: aggregate_key_activity(records_of(df), pause_seconds)
    )
    return BatchStream(records, checkpoint, process_batch, trigger_seconds)
