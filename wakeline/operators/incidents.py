"""Detect consumer incidents: sustained high lag and stalled offsets."""

from pyspark.sql import DataFrame

from wakeline.functions.times import MICROS_PER_SECOND, micros_between
from wakeline.operators.monitoring import MAIN_EXPORTER, clean_samples
from wakeline.plans.runs import find_runs
from wakeline.schemas import SERIES_KEYS

ALERT_LAG_THRESHOLD = 10

_DURATION_EXPR = micros_between("started_at", "ended_at")


def find_lag_episodes(
    group_samples: DataFrame,
    threshold: int = ALERT_LAG_THRESHOLD,
    min_seconds: int = 120,
    max_gap_seconds: int = 120,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Find episodes where consumer lag stayed above the threshold for at least ``min_seconds``.

    A sampling gap longer than ``max_gap_seconds`` ends an episode. ``is_open`` marks episodes with no later sample.
    """
    runs = find_runs(
        clean_samples(group_samples, "consumer_lag", exporter=exporter),
        SERIES_KEYS,
        start="sample_ts",
        state=f"consumer_lag > {threshold}",
        max_gap_micros=max_gap_seconds * MICROS_PER_SECOND,
        measures={
            "samples": ("sum", "1L"),
            "peak": (
                "max",
                "struct(consumer_lag, -unix_micros(sample_ts) AS earliness)",
            ),
        },
    )
    return runs.filter(
        f"state AND {_DURATION_EXPR} >= {min_seconds * MICROS_PER_SECOND}"
    ).selectExpr(
        *SERIES_KEYS,
        "started_at",
        "ended_at",
        "samples",
        "peak.consumer_lag AS peak_lag",
        "timestamp_micros(-peak.earliness) AS peak_at",
        "is_last AS is_open",
    )


def find_stalls(
    group_samples: DataFrame,
    min_seconds: int = 120,
    max_gap_seconds: int = 120,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Find periods of at least ``min_seconds`` where the committed offset was unchanged despite positive lag."""
    runs = find_runs(
        clean_samples(
            group_samples, "committed_offset", "consumer_lag", exporter=exporter
        ),
        SERIES_KEYS,
        start="sample_ts",
        state="CASE WHEN consumer_lag > 0 THEN committed_offset END",
        max_gap_micros=max_gap_seconds * MICROS_PER_SECOND,
        measures={
            "samples": ("sum", "1L"),
            "opening": ("min", "struct(sample_ts, consumer_lag)"),
            "closing": ("max", "struct(sample_ts, consumer_lag)"),
        },
    )
    return runs.filter(
        f"state IS NOT NULL AND {_DURATION_EXPR} >= {min_seconds * MICROS_PER_SECOND}"
    ).selectExpr(
        *SERIES_KEYS,
        "started_at",
        "ended_at",
        "state AS committed_offset",
        "samples",
        "closing.consumer_lag - opening.consumer_lag AS lag_growth",
    )
