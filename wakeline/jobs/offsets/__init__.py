"""Jobs that report log offsets, committed offsets and consumer lag."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.documents import build_lag_reports, build_offsets_documents
from wakeline.functions.times import period_start
from wakeline.operators import offsets
from wakeline.sources.tables import read_table


def next_offsets(
    spark: SparkSession, data_dir: str, trigger_seconds: int = 30
) -> DataFrame:
    """Compute the offsets a consumer should commit after each trigger interval of log time.

    Returns the maximum offset plus 1 for each interval and partition with records. Intervals are computed
    independently, so the offset can decrease when log timestamps are out of order.
    """
    records = read_table(spark, data_dir, "log_records")
    batched_records = records.selectExpr(
        "*", f"{period_start('log_ts', trigger_seconds)} AS batch_start"
    )
    return offsets.next_offsets(batched_records, by=["batch_start"])


def log_end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end offsets of each partition in the retained log.

    ``unused_offsets`` counts offsets in that range that have no record, such as gaps left by transaction markers
    and log compaction.
    """
    return offsets.get_log_extents(read_table(spark, data_dir, "log_records"))


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest committed offset for each consumer group and partition.

    Commits are ordered by sequence number because client clocks are unreliable and a group may deliberately rewind
    its offsets.
    """
    return offsets.get_committed_offsets(read_table(spark, data_dir, "offset_commits"))


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on every partition where it has a committed offset.

    Lag is measured in offsets and is never negative. For empty partitions it is null, not 0.
    """
    return offsets.compute_partition_lags(
        committed_offsets(spark, data_dir), log_end_offsets(spark, data_dir)
    )


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's total lag and a JSON report of its lag by topic and partition.

    Empty partitions are excluded, so a group with only empty partitions gets an empty report.
    """
    return build_lag_reports(partition_lag(spark, data_dir))


def offsets_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each group's committed offsets to a JSON document usable as a reader's starting offsets."""
    return build_offsets_documents(
        committed_offsets(spark, data_dir), ["consumer_group"], "committed_offset"
    )


def commit_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a group's offset, and count the retained records each one replays.

    Rewinds explain downstream duplicates. Offset gaps and expired records can make ``replayed_records`` smaller than
    the difference between the two offsets.
    """
    return offsets.find_rewinds(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "log_records"),
    )


def backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's backlog in records, bytes and age, and when its pending records start to expire.

    Age is measured from the oldest pending record to the latest record in the whole log. Retention is seven days.
    With no pending records, the counts are 0 and the time columns are null.
    """
    return offsets.compute_backlogs(
        read_table(spark, data_dir, "offset_commits"),
        read_table(spark, data_dir, "log_records"),
    )


def consume_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between records being logged and each group committing past them, by hour.

    This measures lag in time instead of offsets. A record is considered consumed at the first commit past its offset,
    regardless of later rewinds. Percentiles are exact and include only consumed records.
    """
    return offsets.compute_consume_delays(
        read_table(spark, data_dir, "log_records"),
        read_table(spark, data_dir, "offset_commits"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect silent data loss by finding offset ranges missing from both the change table and the retained log.

    Returns one row per range. ``place`` is ``table`` or ``log`` when both adjacent offsets are in that location, and
    ``between`` when records expired before they were ingested.
    """
    return offsets.find_missing_offsets(
        read_table(spark, data_dir, "landed_changes"),
        read_table(spark, data_dir, "log_records"),
    )
