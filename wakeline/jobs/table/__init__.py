"""Jobs that build, rewrite and report metrics on the change table."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.jobs.workspace import Workspace
from wakeline.maintenance.backfill import backfill
from wakeline.maintenance.daily_counts import DailyCounts
from wakeline.maintenance.rewrites import (
    compact,
    erase_deleted,
    compact_expired_changes,
)
from wakeline.operators import ingest_health
from wakeline.plans.scratch import scratch_path
from wakeline.sources.change_table import ParquetChangeTable, write_by_event_day
from wakeline.sources.files import Folder
from wakeline.sources.tables import read_table

_HISTORY_NAME = "history"
_EVENT_TIME_RANGE_AGGS = {
    "first_event_ts": "min(event_ts)",
    "last_event_ts": "max(event_ts)",
}


def ensure_change_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace and table over unregistered change files, and count rows per topic through the catalog."""
    workspace = Workspace(spark, "adopted-table")
    table_name, location = workspace.table_address("changes")
    write_by_event_day(
        read_table(spark, data_dir, "landed_changes"),
        Folder(spark, location),
        _HISTORY_NAME,
    )
    ParquetChangeTable(spark, table_name, location).ensure()
    return (
        spark.table(table_name)
        .groupBy("kafka_topic")
        .agg(*named_columns(landed_rows="count(*)", **_EVENT_TIME_RANGE_AGGS))
    )


def partition_by_event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the changes partitioned by UTC event date, and summarise each partition."""
    grouped_by_date = (
        _create_history_table(spark, data_dir).stored().groupBy("event_date")
    )
    return grouped_by_date.agg(
        *named_columns(landed_rows="count(*)", **_EVENT_TIME_RANGE_AGGS)
    )


def append_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole log as one batch into a table of existing changes, and count old and new rows by event date.

    The write is append-only, and late rows go to the partition for their event date. Rows without an event time are
    counted under a null date.
    """
    table = _create_history_table(spark, data_dir)
    backfill(read_table(spark, data_dir, "log_records"), table, "backfill")
    is_existing = f"load_id = '{_HISTORY_NAME}'"
    agg_exprs = named_columns(
        old_rows=f"count_if({is_existing})",
        new_rows=f"count_if(NOT {is_existing})",
        total_rows="count(*)",
        **_EVENT_TIME_RANGE_AGGS,
    )
    return table.stored().groupBy("event_date").agg(*agg_exprs)


def event_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 3, 12, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 3, 7, 12, tzinfo=timezone.utc),
) -> DataFrame:
    """Write the changes partitioned by event date, and read an event-time range using partition pruning.

    ``start`` is inclusive and ``end`` is exclusive. Write time does not affect the result.
    """
    return _create_history_table(spark, data_dir).read(start, end)


def compact_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change table and remove duplicates caused by batch replays.

    Keeps the earliest-written row for each log position; ``copies`` is the row count before deduplication. Small
    batches are compacted into a few files per day. The job fails if any position is lost.
    """
    changes = read_table(spark, data_dir, "landed_changes")
    return compact(
        changes, *Workspace(spark, "compaction").table_address("changes")
    ).read()


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the change table to erase the personal data of customers deleted at the source.

    All rows are kept for lineage, but both images are cleared if either belongs to a deleted customer. Customers who
    were later recreated are not erased. The job fails if any image of a deleted customer remains.
    """
    changes = read_table(spark, data_dir, "landed_changes")
    return erase_deleted(
        changes, *Workspace(spark, "erasure").table_address("changes")
    ).read()


def expire_changes(
    spark: SparkSession, data_dir: str, retention_days: int = 7
) -> DataFrame:
    """Rewrite the change table to drop expired changes, keeping each customer's latest expired change.

    This limits table growth while keeping every customer's current state derivable; the job fails if that state is
    not preserved. ``is_baseline`` flags the expired changes that are kept.
    """
    changes = read_table(spark, data_dir, "landed_changes")
    return compact_expired_changes(
        changes, *Workspace(spark, "expiry").table_address("changes"), retention_days
    )


def daily_change_counts(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2025, 3, 4, tzinfo=timezone.utc),
        datetime(2025, 3, 8, tzinfo=timezone.utc),
    ),
) -> DataFrame:
    """Build the daily change counts table incrementally, using ``cuts`` as write-time cutoffs.

    Returns one row per event date, source and op. Each increment reads only its own rows. Late rows update earlier
    dates, and replayed log positions are not double-counted.
    """
    changes = read_table(spark, data_dir, "landed_changes")
    daily_counts = DailyCounts(spark, scratch_path(spark, "daily-counts"))
    for cutoff in (*cuts, None):
        daily_counts.update(changes, cutoff)
    return daily_counts.read()


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency from source event to table write, split into source-to-log and log-to-table stages.

    Returns one row per topic and write date, with exact percentiles. Replays are excluded. Negative and extreme
    values, which indicate clock skew, are included.
    """
    return ingest_health.compute_latencies(
        read_table(spark, data_dir, "landed_changes")
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per day, per topic and overall, without sorting the table.

    A null day marks a topic subtotal, and a null topic marks the grand total. All stored rows with an event time are
    counted, including replays.
    """
    return ingest_health.estimate_latencies(
        read_table(spark, data_dir, "landed_changes")
    )


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each micro-batch that wrote to the change table.

    Rows with the same write time form a batch. Reports each batch's size and spread, the number of its rows already
    written by an earlier batch, and the time since the previous batch.
    """
    return ingest_health.compute_batch_statistics(
        read_table(spark, data_dir, "landed_changes")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data for each event date to show when that date is complete.

    Returns one row per event date and write date. ``complete_share`` is the cumulative fraction of the event date's
    changes ingested by that write date.
    """
    return ingest_health.compute_daily_completeness(
        read_table(spark, data_dir, "landed_changes")
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers changed per day and per trailing week, to help size merges.

    Returns one row per source table and write date. A customer changed on several days counts once in the week.
    """
    return ingest_health.estimate_distinct_customers(
        read_table(spark, data_dir, "landed_changes")
    )


def _create_history_table(spark: SparkSession, data_dir: str) -> ParquetChangeTable:
    table = Workspace(spark, "change-table").change_table()
    table.append(read_table(spark, data_dir, "landed_changes"), _HISTORY_NAME)
    return table
