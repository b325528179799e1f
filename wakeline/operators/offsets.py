"""Log offsets, committed consumer offsets, and consumer lag metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import at_least_zero, named_columns
from wakeline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    millis_between,
    period_start,
)
from wakeline.plans.ordered import (
    ChunkedOrdering,
    RunningAggregate,
    aggregate_as_of,
    integer_chunk_expr,
)
from wakeline.plans.percentiles import summarise_distribution
from wakeline.plans.scratch import materialize
from wakeline.schemas import PARTITION, RECORD_KEYS, SERIES_KEYS

RETENTION_SECONDS = 7 * DAY

# Blocks of 4,096 offsets that contain no lookup position are pre-aggregated before the shuffle.
_BLOCK_BITS = 12
_BLOCKS_PER_CHUNK_BITS = 8


def next_offsets(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the next offset to commit (highest offset plus 1) and the record count per partition and ``by`` group."""
    return records.groupBy(*by, *PARTITION).agg(
        *named_columns(next_offset="max(log_offset) + 1", records="count(*)")
    )


def get_log_extents(records: DataFrame) -> DataFrame:
    """Return each partition's offset range, record count, unused offset count and last record timestamp."""
    return records.groupBy(*PARTITION).agg(
        *named_columns(
            start_offset="min(log_offset)",
            end_offset="max(log_offset) + 1",
            records="count(*)",
            unused_offsets="max(log_offset) + 1 - min(log_offset) - count(*)",
            last_record_ts="max_by(log_ts, log_offset)",
        )
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer group's latest ``committed_offset`` per partition, even if an earlier one was higher."""
    return commits.groupBy(*SERIES_KEYS).agg(
        *named_columns(
            committed_offset="max_by(next_offset, commit_seq)",
            commit_seq="max(commit_seq)",
            committed_at="max_by(committed_at, commit_seq)",
            commits="count(DISTINCT commit_seq)",
        )
    )


def compute_partition_lags(
    committed_offsets: DataFrame, end_offsets: DataFrame
) -> DataFrame:
    """Compute consumer lag as ``end_offset - committed_offset``, clamped at zero and null if either is unknown."""
    return committed_offsets.join(
        end_offsets.selectExpr(*PARTITION, "end_offset"), list(PARTITION), "left"
    ).selectExpr(
        *SERIES_KEYS,
        "committed_offset",
        "end_offset",
        f"{at_least_zero('end_offset - committed_offset')} AS consumer_lag",
    )


def summarise_remaining_records(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Aggregate the records at or above each position's ``log_offset`` in its partition.

    Adds ``records``, ``value_bytes``, ``oldest_ts`` and ``first_offset`` to the positions. To avoid a
    range join, records are pre-aggregated per offset block, and keep per-offset granularity only in
    the few blocks that contain a position. The log is scanned once and very little data is shuffled.
    """
    block_expr = (
        f"shiftleft(shiftright(log_offset, {_BLOCK_BITS}), {_BLOCK_BITS}) AS block"
    )
    positions = materialize(positions, "positions")
    position_blocks = positions.selectExpr(
        *PARTITION, block_expr, "true AS is_cut"
    ).distinct()
    partial_aggregates = (
        records.selectExpr(
            *RECORD_KEYS, block_expr, "log_ts", "octet_length(record_value) AS length"
        )
        .join(position_blocks, [*PARTITION, "block"], "left")
        .groupBy(*PARTITION, *named_columns(cell="if(is_cut, log_offset, block)"))
        .agg(
            *named_columns(
                _count="count(*)",
                _bytes="sum(length)",
                _oldest="min(log_ts)",
                _first="min(log_offset)",
            )
        )
        .withColumnRenamed("cell", "log_offset")
    )
    return aggregate_as_of(
        positions,
        partial_aggregates,
        PARTITION,
        "log_offset",
        f"shiftright(log_offset, {_BLOCK_BITS + _BLOCKS_PER_CHUNK_BITS})",
        records=RunningAggregate("sum", "_count", ahead=True),
        value_bytes=RunningAggregate("sum", "_bytes", ahead=True),
        oldest_ts=RunningAggregate("min", "_oldest", ahead=True),
        first_offset=RunningAggregate("min", "_first", ahead=True),
    )


def compute_backlogs(
    commits: DataFrame, records: DataFrame, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Compute the size, age and earliest expiry time of each consumer group's backlog per partition."""
    positions = get_committed_offsets(commits).selectExpr(
        *SERIES_KEYS, "committed_offset AS log_offset"
    )
    backlogs = summarise_remaining_records(records, positions).withColumn(
        "newest_ts", records.selectExpr("max(log_ts)").scalar()
    )
    return backlogs.selectExpr(
        *SERIES_KEYS,
        "records AS pending_records",
        "value_bytes AS pending_bytes",
        "oldest_ts AS oldest_pending_ts",
        f"{millis_between('oldest_ts', 'newest_ts')} AS age_ms",
        f"timestamp_micros(unix_micros(oldest_ts) + {retention_seconds * MICROS_PER_SECOND}) AS expires_at",
    )


def find_rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, and count the retained records it must replay."""
    commit_ordering = ChunkedOrdering(
        SERIES_KEYS, ["commit_seq"], integer_chunk_expr("commit_seq")
    )
    rewind_columns = (
        "commit_seq",
        *SERIES_KEYS,
        "committed_at",
        "from_offset",
        "to_offset",
    )
    rewind_bounds = (
        commit_ordering.scan(
            commits.distinct(), earlier=commit_ordering.previous("next_offset")
        )
        .filter("next_offset < earlier.next_offset")
        .selectExpr(
            "*", "earlier.next_offset AS from_offset", "next_offset AS to_offset"
        )
        .selectExpr(
            *rewind_columns,
            "stack(2, to_offset, 1, from_offset, -1) AS (log_offset, sign)",
        )
    )
    return (
        summarise_remaining_records(records, rewind_bounds)
        .groupBy(*rewind_columns)
        .agg(*named_columns(replayed_records="sum(sign * records)"))
    )


def compute_consume_delays(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Summarise the latency from each record to the first commit past it, per consumer group, topic and hour."""
    consumer_partitions = materialize(
        commits.selectExpr(*SERIES_KEYS).distinct(), "readers"
    )
    consumer_records = records.selectExpr(*RECORD_KEYS, "log_ts").join(
        consumer_partitions, list(PARTITION)
    )
    # A commit covers all lower offsets, so each record matches the earliest commit with a higher `next_offset`.
    commits_by_offset = commits.groupBy(
        *SERIES_KEYS, *named_columns(log_offset="next_offset - 1")
    ).agg(
        *named_columns(
            commit_seq="min(commit_seq)",
            committed_at="min_by(committed_at, commit_seq)",
        )
    )
    first_commit = RunningAggregate(
        "min",
        "if(commit_seq IS NULL, NULL, struct(commit_seq, committed_at))",
        ahead=True,
    )
    records_with_commit = aggregate_as_of(
        consumer_records,
        commits_by_offset,
        SERIES_KEYS,
        "log_offset",
        integer_chunk_expr("log_offset"),
        commit=first_commit,
    )
    delays = records_with_commit.selectExpr(
        "consumer_group",
        "topic",
        f"{period_start('log_ts', HOUR)} AS hour_start",
        f"{millis_between('log_ts', 'commit.committed_at')} AS delay_ms",
    )
    keys = ["consumer_group", "topic", "hour_start"]
    return summarise_distribution(delays, keys, "delay_ms", [50, 95]).selectExpr(
        *keys,
        "row_count AS records",
        "value_count AS consumed",
        "p50 AS p50_ms",
        "p95 AS p95_ms",
        "maximum AS max_ms",
    )


def find_missing_offsets(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Find offset ranges that are missing from both the change table and the log.

    Offsets are packed into 64-bit bitmaps before the shuffle, and only the boundaries of contiguous
    runs are unpacked. ``place`` indicates whether the gap is in the table, in the log or between them.
    """
    offsets = landed.selectExpr(
        "kafka_topic AS topic",
        "kafka_partition AS log_partition",
        "kafka_offset AS log_offset",
        "true AS is_landed",
    ).unionByName(records.selectExpr(*RECORD_KEYS, "false AS is_landed"))
    bit_mask = "shiftleft(1L, int(log_offset & 63))"
    bitmaps = offsets.groupBy(*PARTITION, *named_columns(base="log_offset & ~63L")).agg(
        *named_columns(
            present=f"bit_or({bit_mask})",
            landed=f"bit_or(if(is_landed, {bit_mask}, 0L))",
        )
    )
    # A run starts at a set bit whose next lower bit is clear, and ends at one whose next higher bit is clear.
    run_starts = "filter(sequence(0, 63), place -> getbit(present & ~shiftleft(present, 1), place) = 1)"
    run_ends = "filter(sequence(0, 63), place -> getbit(present & ~shiftrightunsigned(present, 1), place) = 1)"
    runs = bitmaps.selectExpr(
        "*", f"inline(arrays_zip({run_starts}, {run_ends})) AS (low, high)"
    ).selectExpr(
        *PARTITION,
        "base + low AS run_start",
        "base + high AS run_end",
        "getbit(landed, low) AS starts_landed",
        "getbit(landed, high) AS ends_landed",
    )
    offset_ordering = ChunkedOrdering(
        PARTITION, ["run_start"], integer_chunk_expr("run_start")
    )
    return (
        offset_ordering.scan(
            runs, earlier=offset_ordering.previous("run_end", "ends_landed")
        )
        .filter("run_start - 1 > earlier.run_end")
        .selectExpr(
            *PARTITION,
            "earlier.run_end + 1 AS gap_start",
            "run_start - 1 AS gap_end",
            "run_start - 1 - earlier.run_end AS missing",
            "array('log', 'between', 'table')[earlier.ends_landed + starts_landed] AS place",
        )
    )
