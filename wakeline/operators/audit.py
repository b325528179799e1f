"""Build audit snapshots from offset commits, and validate and query their history."""

from pyspark.sql import DataFrame

from wakeline.functions.documents import (
    LAG_REPORT_JSON,
    expand_offsets,
    nest_by_partition,
    with_offset_entries,
    with_report_entries,
)
from wakeline.functions.sql import at_least_zero, digest, named_columns, struct
from wakeline.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    from_iso,
    period_number,
    to_iso,
)
from wakeline.operators.offsets import get_log_extents, summarise_remaining_records
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import RunningAggregate, aggregate_as_of
from wakeline.plans.scratch import materialize
from wakeline.schemas import PARTITION, RECORD_KEYS, SERIES_KEYS

_COMMIT_CALL_KEYS = ("consumer_group", "committed_at")


def build_snapshots(commit_calls: DataFrame) -> DataFrame:
    """Build one audit record per commit call from per-partition ``next_offset`` and ``end_offset`` rows.

    A commit call is identified by ``consumer_group`` and ``committed_at``. If an end offset is unknown, that
    partition's lag is null and the report has no total.
    """
    lag_expr = at_least_zero("end_offset - next_offset")
    lags = commit_calls.selectExpr(
        *_COMMIT_CALL_KEYS, *PARTITION, "next_offset", f"{lag_expr} AS consumer_lag"
    )
    all_lags_known = "forall(flatten(transform(map_values(consumer_lag_map), own -> map_values(own))), n -> n IS NOT NULL)"
    nested = nest_by_partition(
        lags, _COMMIT_CALL_KEYS, "next_offset", "consumer_lag"
    ).selectExpr(
        "* EXCEPT (consumer_lag_total)",
        f"CASE WHEN {all_lags_known} THEN consumer_lag_total END AS consumer_lag_total",
    )
    return nested.selectExpr(
        "consumer_group",
        "to_json(next_offset_map) AS offsets_json",
        f"{LAG_REPORT_JSON} AS commit_result_json",
        f"{to_iso('committed_at')} AS committed_at",
    )


def reconstruct_snapshots(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Rebuild the audit record for every past commit call, with lag computed as of the commit time."""
    commit_calls = commits.groupBy(*SERIES_KEYS, "committed_at").agg(
        *named_columns(next_offset="max_by(next_offset, commit_seq)")
    )
    end_offsets = get_end_offsets_between_commits(records, commits)
    chunk_expr = period_number("committed_at", MINUTE)
    calls_with_log_end = aggregate_as_of(
        commit_calls,
        end_offsets,
        PARTITION,
        "committed_at",
        chunk_expr,
        log_end=RunningAggregate("max", "reached"),
    )
    # A partition with no records at commit time has zero lag.
    return build_snapshots(
        calls_with_log_end.selectExpr(
            "*", "coalesce(log_end, next_offset) AS end_offset"
        )
    )


def get_end_offsets_between_commits(
    records: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each partition's end offset (``reached``) for each interval between commit calls on its topic.

    Records in the same interval are visible to the same calls, so they are pre-aggregated to one row before the
    shuffle. An interval ends at ``committed_at``: the earlier of the next call's time and the minute's last microsecond.
    """
    commits_by_minute = commits.groupBy(
        "topic", *named_columns(minute=period_number("committed_at", MINUTE))
    )
    commit_times = materialize(
        commits_by_minute.agg(*named_columns(times="collect_set(committed_at)")),
        "call-times",
    )
    minute_end = f"timestamp_micros((minute + 1) * {MINUTE * MICROS_PER_SECOND} - 1)"
    interval_end = (
        f"least(array_min(filter(times, called -> called >= log_ts)), {minute_end})"
    )
    return (
        records.selectExpr(
            *RECORD_KEYS, "log_ts", f"{period_number('log_ts', MINUTE)} AS minute"
        )
        .join(commit_times, ["topic", "minute"], "left")
        .groupBy(*PARTITION, *named_columns(committed_at=interval_end))
        .agg(*named_columns(reached="max(log_offset) + 1"))
    )


def get_lag_history(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's reported total lag, the sum of its partition lags, and the partition with the highest lag.

    These columns are null if the report cannot be parsed.
    """
    max_lag_entry = (
        "get(entries, int(array_position(entries.value, array_max(entries.value))) - 1)"
    )
    return (
        with_report_entries(snapshots, "commit_result_json")
        .selectExpr(
            "*",
            "CASE WHEN entries IS NOT NULL THEN report.totalLag END AS reported_lag",
            "aggregate(entries, 0L, (total, entry) -> try_add(total, entry.value)) AS summed_lag",
            f"{max_lag_entry} AS worst",
        )
        .selectExpr(
            "file_name",
            "consumer_group",
            f"{from_iso('committed_at')} AS committed_at",
            "reported_lag",
            "summed_lag",
            "bigint(array_size(entries)) AS partitions",
            "worst.topic AS worst_topic",
            "worst.log_partition AS worst_partition",
            "reported_lag = summed_lag AS is_consistent",
        )
    )


def summarise_tracked_partitions(snapshots: DataFrame) -> DataFrame:
    """Return the latest offset and lag, snapshot count and peak lag for each consumer group and partition."""
    snapshot_keys = ["file_name", "consumer_group"]
    lags = with_report_entries(snapshots, "commit_result_json").selectExpr(
        *snapshot_keys, "inline(entries)"
    )
    return (
        expand_offsets(snapshots, "offsets_json", snapshot_keys)
        .join(lags, [*snapshot_keys, *PARTITION])
        .groupBy(*SERIES_KEYS)
        .agg(
            *named_columns(
                next_offset="max_by(next_offset, file_name)",
                consumer_lag="max_by(value, file_name)",
                snapshots="count(*)",
                peak_lag="max(value)",
            )
        )
    )


def audit_batches(landed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the snapshots that exactly match each landed batch's next offsets, and label it missing, ok or repeated."""
    offset_entry = struct(
        {
            "topic": "kafka_topic",
            "log_partition": "kafka_partition",
            "value": "next_offset",
        }
    )
    batches = (
        landed.groupBy("iceberg_written_at", "kafka_topic", "kafka_partition")
        .agg(*named_columns(next_offset="max(kafka_offset) + 1", rows="count(*)"))
        .groupBy("iceberg_written_at")
        .agg(
            *named_columns(
                landed_rows="sum(rows)",
                partitions="count(*)",
                content=digest(f"to_json(sort_array(collect_list({offset_entry})))"),
            )
        )
    )
    snapshot_counts = (
        with_offset_entries(snapshots, "offsets_json")
        .groupBy(*named_columns(content=digest("to_json(entries)")))
        .agg(*named_columns(files="count(*)", first_file="min(file_name)"))
    )
    return join_totals(batches, snapshot_counts, ["content"], "left").selectExpr(
        "iceberg_written_at",
        "landed_rows",
        "partitions",
        "coalesce(files, 0) AS snapshots",
        "first_file",
        "CASE WHEN files IS NULL THEN 'missing' WHEN files = 1 THEN 'ok' ELSE 'repeated' END AS verdict",
    )


def get_restart_offsets(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Return each group's restart offsets from its latest snapshots, and how many offsets have since expired."""
    saved_offsets = (
        expand_offsets(snapshots, "offsets_json", keep=["file_name", "consumer_group"])
        .filter("is_valid")
        .groupBy(*SERIES_KEYS)
        .agg(
            *named_columns(
                file_name="max(file_name)", log_offset="max_by(next_offset, file_name)"
            )
        )
    )
    start_offsets = get_log_extents(records).selectExpr(*PARTITION, "start_offset")
    return (
        summarise_remaining_records(records, saved_offsets)
        .join(start_offsets, list(PARTITION), "left")
        .selectExpr(
            *SERIES_KEYS,
            "file_name",
            "coalesce(first_offset, log_offset) AS restart_offset",
            "records AS records_to_read",
            f"{at_least_zero('start_offset - log_offset')} AS expired_offsets",
        )
    )
