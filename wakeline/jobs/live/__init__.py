"""Streaming jobs that incrementally maintain a derived table. Each is stopped and restarted once during its run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.workspace import (
    REPLAY_RECORDS,
    Workspace,
    restartable_cap,
    run_with_restart,
)
from wakeline.operators.customers import live_customers
from wakeline.operators.traffic import bursts
from wakeline.schemas import RECORD_KEYS
from wakeline.sources.tables import read_table
from wakeline.streaming.activity import (
    key_activity_table,
    start_key_activity,
    start_window_counts,
    window_counts_table,
)
from wakeline.streaming.alerts import (
    filter_alert_samples,
    open_notices_table,
    start_alerts,
)
from wakeline.streaming.lag import open_lag_table, start_lag_table
from wakeline.streaming.replica import customer_table, start_replica
from wakeline.streaming.resends import open_dedup_state_table, start_dropping_resends


def stream_current_state(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Replicate the customer table by applying upserts and deletes from the log, and return non-deleted customers.

    The latest change in source order wins regardless of arrival order, so a late change cannot overwrite a newer
    one or undo a delete. Customers are keyed by the id in the row image, not by the record key.
    """
    workspace = Workspace(spark, "replica")
    customers = customer_table(spark, workspace / "customers")
    batches, read_records = workspace.replayed_log(data_dir, cap)
    run_with_restart(
        partial(
            start_replica,
            batches,
            customers,
            workspace.checkpoint,
            records_of=read_records,
        )
    )
    return live_customers(customers.read()).drop("email", "credit_limit")


def stream_dedupe_resends(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Deduplicate producer resends into a new log and return the remaining records.

    A record is dropped if a lower offset in the same partition had the same key and value within the previous seven
    days of log time. Null and empty values are always kept.
    """
    workspace = Workspace(spark, "resends")
    log, subscription = workspace.ordered_log(
        data_dir, restartable_cap(spark, data_dir, cap)
    )
    output_log, _ = workspace.new_log(subscription.max_records_per_batch, name="output")
    records = log.stream(subscription, workspace.checkpoint)
    run_with_restart(
        partial(
            start_dropping_resends,
            records,
            output_log,
            open_dedup_state_table(spark, workspace / "seen"),
            workspace.checkpoint,
        )
    )
    return output_log.read().selectExpr(
        *RECORD_KEYS, "log_ts", "octet_length(record_value) AS value_bytes"
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per source table in five-minute event-time windows, updating past windows with late data.

    Returns one row per window and source table, with counts of creates, updates, deletes and other operations, and
    the maximum event-to-log delay. Only records without an event time are excluded.
    """
    workspace = Workspace(spark, "window-counts")
    counts_table = window_counts_table(spark, workspace / "counts")
    records = workspace.file_stream(data_dir, "log_records")
    run_with_restart(
        partial(start_window_counts, records, counts_table, workspace.checkpoint)
    )
    return counts_table.read()


def stream_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each consumer group's lag per partition by streaming both the log and the offset commits.

    The output schema matches ``partition_lag``. New records increase the lag of a group that has stopped committing,
    which the group's own reports would never show.
    """
    workspace = Workspace(spark, "live-lag")
    lag_table = open_lag_table(spark, workspace / "lags")
    commits = workspace.divided_stream(data_dir, "offset_commits")
    records = workspace.divided_stream(data_dir, "log_records", RECORD_KEYS)
    run_with_restart(
        partial(start_lag_table, records, commits, lag_table, workspace.checkpoint)
    )
    return lag_table.read()


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire an alert when a series' lag exceeds 10, resolve it at 2 or less, and return all notifications.

    The gap between the thresholds (hysteresis) prevents flapping. Notifications for a series alternate between
    ``firing`` and ``resolved``, and each includes the time the alert started firing.
    """
    workspace = Workspace(spark, "live-alerts")
    notices_table = open_notices_table(spark, workspace / "notices")
    samples = workspace.ordered_stream(
        filter_alert_samples(read_table(spark, data_dir, "group_samples")),
        ["sample_ts"],
    )
    run_with_restart(
        partial(start_alerts, samples, notices_table, workspace.checkpoint)
    )
    return notices_table.read()


def stream_change_bursts(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Detect bursts of three or more records with the same key, each less than a minute after the previous one.

    Bursts suggest update loops or bulk jobs. Returns one row per burst across all partitions of the key's topic,
    including ongoing bursts.
    """
    workspace = Workspace(spark, "bursts")
    activity_table = key_activity_table(spark, workspace / "activity")
    batches, read_records = workspace.replayed_log(data_dir, cap)
    run_with_restart(
        partial(
            start_key_activity,
            batches,
            activity_table,
            workspace.checkpoint,
            records_of=read_records,
        )
    )
    return bursts(activity_table.read())
