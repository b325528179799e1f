"""Log traffic analysis: partition skew, hot keys, bursts, and backlog simulation under batch size caps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.functions.times import MICROS_PER_SECOND, period_number
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr
from wakeline.plans.runs import find_runs
from wakeline.schemas import PARTITION

TRIGGER_SECONDS = 30
BURST_PAUSE_SECONDS = 60

KEY_ACTIVITY_SCHEMA = (
    "topic string, record_key binary, period bigint, first_ts timestamp, last_ts timestamp, "
    "records bigint, value_bytes bigint"
)


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's record count relative to the topic mean, and its most frequent key."""
    has_key = "record_key IS NOT NULL"
    return (
        records.groupBy(*PARTITION, "record_key")
        .agg(
            *named_columns(
                key_records="count(*)",
                key_bytes="sum(coalesce(octet_length(record_value), 0))",
            )
        )
        .groupBy(*PARTITION)
        .agg(
            *named_columns(
                records="sum(key_records)",
                value_bytes="sum(key_bytes)",
                distinct_keys="count(record_key)",
                null_keys=f"sum(if({has_key}, 0, key_records))",
                top=f"min(struct(-key_records AS negated, record_key)) FILTER (WHERE {has_key})",
            )
        )
        .selectExpr(
            *PARTITION,
            "records",
            "value_bytes",
            "records / avg(records) OVER (PARTITION BY topic) AS skew",
            "distinct_keys",
            "null_keys",
            "hex(top.record_key) AS top_key_hex",
            "coalesce(-top.negated, 0) AS top_key_records",
        )
    )


def find_hot_keys(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of their topic's keyed records, using a frequent-items sketch.

    The sketch's error is below 10% of ``min_share`` for any row order, and the reporting threshold is 75%
    of it. Every key that reaches ``min_share`` is therefore returned, and no key below half of it is.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        records.filter("record_key IS NOT NULL")
        .groupBy("topic")
        .agg(
            *named_columns(
                top=f"approx_top_k(hex(record_key), {top_k}, {max_items_tracked})",
                topic_records="count(*)",
            )
        )
        .selectExpr(
            "topic", "inline(top) AS (key_hex, estimated_records)", "topic_records"
        )
        .filter(f"estimated_records >= {threshold}D * topic_records")
    )


def get_key_placements(records: DataFrame) -> DataFrame:
    """Return how each key's records are distributed across its topic's partitions.

    ``partitions`` counts the key's partitions, ``strays`` counts its records outside the most used
    one, and ``is_interleaved`` is true if its time ranges in different partitions overlap.
    """
    # Each window contains one row per log partition of the key.
    preceding_window = "PARTITION BY topic, record_key ORDER BY first_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        records.filter("record_key IS NOT NULL")
        .groupBy(*PARTITION, "record_key")
        .agg(
            *named_columns(
                stayed="count(*)", first_ts="min(log_ts)", last_ts="max(log_ts)"
            )
        )
        .selectExpr(
            "*",
            f"coalesce(first_ts <= max(last_ts) OVER ({preceding_window}), false) AS overlaps",
        )
        .groupBy("topic", "record_key")
        .agg(
            *named_columns(
                partitions="count(*)",
                strays="sum(stayed) - max(stayed)",
                is_interleaved="bool_or(overlaps)",
            )
        )
    )


def summarise_key_placements(placements: DataFrame) -> DataFrame:
    """Summarise ``get_key_placements`` per topic, including the key with the most records outside its main partition."""
    return placements.groupBy("topic").agg(
        *named_columns(
            keys="count(*)",
            moved_keys="count_if(partitions > 1)",
            interleaved_keys="count_if(is_interleaved)",
            stray_records="sum(strays)",
            worst_key_hex="hex(min_by(record_key, struct(-strays, record_key)) FILTER (WHERE partitions > 1))",
        )
    )


def simulate_capped_backlog(
    records: DataFrame,
    batch_caps: Sequence[int],
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Simulate the records processed and the remaining backlog at each trigger with arrivals, per batch size cap.

    Uses the closed form of Lindley's recursion instead of replaying the queue step by step. ``surplus``
    is the total of earlier arrivals minus the total capacity of earlier triggers. The backlog carried
    into a trigger is the surplus minus its running minimum.
    """
    arrivals = records.groupBy(
        *named_columns(tick=f"{period_number('log_ts', trigger_seconds)} + 1")
    ).agg(*named_columns(arrived="count(*)"))
    surpluses = (
        ChunkedOrdering([], ["tick"], integer_chunk_expr("tick"))
        .scan(arrivals, earlier=RunningAggregate("sum", "arrived", inclusive=False))
        .selectExpr(
            "*", f"explode(array({comma_separated(map(str, batch_caps))})) AS batch_cap"
        )
        .selectExpr(
            "batch_cap", "tick", "arrived", "earlier - batch_cap * tick AS surplus"
        )
    )
    return (
        ChunkedOrdering(["batch_cap"], ["tick"], integer_chunk_expr("tick"))
        .scan(surpluses, lowest=RunningAggregate("min", "surplus"))
        .selectExpr("*", "surplus - lowest + arrived AS waiting")
        .selectExpr(
            "batch_cap",
            f"timestamp_seconds(tick * {trigger_seconds}) AS trigger_ts",
            "arrived",
            "least(waiting, batch_cap) AS taken",
            "greatest(waiting - batch_cap, 0) AS backlog",
            "(waiting - 1) div batch_cap AS triggers_to_drain",
        )
    )


def aggregate_key_activity(
    records: DataFrame, pause_seconds: int = BURST_PAUSE_SECONDS
) -> DataFrame:
    """Project keyed records to ``KEY_ACTIVITY_SCHEMA``, in periods too short to contain a gap of ``pause_seconds``."""
    return records.filter("record_key IS NOT NULL").selectExpr(
        "topic",
        "record_key",
        f"{period_number('log_ts', pause_seconds)} AS period",
        "log_ts AS first_ts",
        "log_ts AS last_ts",
        "1L AS records",
        "bigint(coalesce(octet_length(record_value), 0)) AS value_bytes",
    )


def combine_activity(activity: DataFrame) -> DataFrame:
    """Aggregate activity to one row per topic, key and period, which bounds the row count for hot keys."""
    return activity.groupBy("topic", "record_key", "period").agg(
        *named_columns(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            records="sum(records)",
            value_bytes="sum(value_bytes)",
        )
    )


def bursts(
    activity: DataFrame, pause_seconds: int = BURST_PAUSE_SECONDS, min_records: int = 3
) -> DataFrame:
    """Sessionize combined activity into bursts: runs of a key's records with gaps shorter than ``pause_seconds``."""
    runs = find_runs(
        activity,
        ["topic", "record_key"],
        start="first_ts",
        end="last_ts",
        max_gap_micros=pause_seconds * MICROS_PER_SECOND - 1,
        measures={"records": ("sum", "records"), "value_bytes": ("sum", "value_bytes")},
    )
    return runs.filter(f"records >= {min_records}").selectExpr(
        "topic",
        "hex(record_key) AS key_hex",
        "started_at",
        "ended_at",
        "records",
        "value_bytes",
    )
