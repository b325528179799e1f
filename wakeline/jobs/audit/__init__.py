"""Jobs for audit snapshots of committed offsets."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.documents import expand_offsets, build_offsets_documents
from wakeline.operators.audit import (
    audit_batches,
    get_lag_history,
    get_restart_offsets,
    reconstruct_snapshots,
)
from wakeline.plans.scratch import scratch_path
from wakeline.sources.snapshots import append_snapshots, read_snapshots
from wakeline.sources.tables import read_table, write_table


def offset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON audit snapshot for every commit call and read the snapshots back.

    This backfills the audit trail for consumer groups that have none. Each snapshot contains the commit's offsets
    document and a lag report computed against the log as of the commit time.
    """
    path = scratch_path(spark, "snapshots")
    commits_df = read_table(spark, data_dir, "offset_commits")
    records_df = read_table(spark, data_dir, "log_records")
    append_snapshots(reconstruct_snapshots(commits_df, records_df), path, "backfill")
    return read_snapshots(spark, path).drop("file_name")


def offsets_from_json(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Explode all snapshot offsets into rows. Invalid documents are flagged, or fail the job if ``strict`` is set.

    Returns one row per entry. An invalid document has all its entries discarded and produces one row with ``is_valid``
    false; a blank document produces no rows.
    """
    snapshots_df = read_table(spark, data_dir, "offset_snapshots")
    return expand_offsets(
        snapshots_df, "offsets_json", ["file_name", "consumer_group"], strict
    )


def snapshot_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots as JSON and read them back as a lag history, validating each report's total.

    Returns one row per snapshot: the reported total, the sum of the partition lags, whether they match, and the
    partition with the highest lag. These are null if the report cannot be parsed.
    """
    path = scratch_path(spark, "snapshots")
    append_snapshots(read_table(spark, data_dir, "offset_snapshots"), path, "export")
    return get_lag_history(read_snapshots(spark, path))


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed batches with missing or duplicate offset snapshots.

    Append, commit and snapshot are separate steps, so a crash can leave them inconsistent. Returns one row per batch,
    with a ``verdict`` of ``ok``, ``missing`` or ``repeated`` based on how many snapshots exactly match its offsets.
    """
    return audit_batches(
        read_table(spark, data_dir, "landed_changes"),
        read_table(spark, data_dir, "offset_snapshots"),
    )


def restart_from_snapshots(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Recover each consumer group's restart offsets after checkpoint loss and report what has expired from the log.

    A partition's offset comes from the latest valid snapshot that includes it, and is advanced to the earliest retained
    record if needed. Also writes an offsets document per group, which can be used as the ingest's starting offsets.
    """
    path = path or scratch_path(spark, "restart")
    snapshots_df = read_table(spark, data_dir, "offset_snapshots")
    records_df = read_table(spark, data_dir, "log_records")
    offsets_df = write_table(
        get_restart_offsets(snapshots_df, records_df), f"{path}/positions"
    )
    build_offsets_documents(
        offsets_df, ["consumer_group"], "restart_offset"
    ).write.json(f"{path}/documents")
    return offsets_df
