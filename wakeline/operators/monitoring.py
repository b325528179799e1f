"""Sample offsets over time and compute lag and throughput metrics for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.sql import at_least_zero, comma_separated, named_columns, quoted
from wakeline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    next_tick_number,
    period_number,
    period_start,
)
from wakeline.operators.offsets import RETENTION_SECONDS
from wakeline.plans.ordered import ChunkedOrdering
from wakeline.plans.sliding import SlidingWindows
from wakeline.schemas import PARTITION, SERIES_KEYS
from wakeline.session import get_parallelism

MAIN_EXPORTER = "kafka-exporter"
SCRAPE_SECONDS = 30
RATE_WINDOW_SECONDS = 120


def filter_by_exporter(samples: DataFrame, exporter: str = MAIN_EXPORTER) -> DataFrame:
    """Filter samples to one exporter to avoid double counting series reported by multiple exporters."""
    return samples.filter(f"scrape_job = {quoted(exporter)}").drop("scrape_job")


def clean_samples(
    samples: DataFrame, *required_columns: str, exporter: str = MAIN_EXPORTER
) -> DataFrame:
    """Return one exporter's deduplicated samples, dropping rows with a null in any of ``required_columns``."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in required_columns
    )
    return filter_by_exporter(samples, exporter).filter(not_null_condition).distinct()


def sample_offsets(
    records: DataFrame,
    commits: DataFrame,
    step_seconds: int = SCRAPE_SECONDS,
    topic_pattern: str | None = None,
    group_pattern: str | None = None,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Reconstruct exporter samples of log end offset, committed offset and lag per consumer group and partition.

    Sampling ticks cover the time range of the records and commits, limited to the retention period.
    Both inputs are pre-aggregated to one row per tick, so a window holds at most retention / step rows.
    Ticks with no activity are forward-filled only after the last shuffle.

    Args:
        topic_pattern: Regular expression matched anywhere in the topic name. Defaults to all topics.
        group_pattern: Equivalent filter for consumer group names.
    """
    if topic_pattern is not None:
        records, commits = (
            df.filter(F.col("topic").rlike(topic_pattern)) for df in (records, commits)
        )
    if group_pattern is not None:
        commits = commits.filter(F.col("consumer_group").rlike(group_pattern))
    records = records.selectExpr(
        "*", f"{next_tick_number('log_ts', step_seconds)} AS due"
    )
    commits = commits.selectExpr(
        "*", f"{next_tick_number('committed_at', step_seconds)} AS due"
    )
    event_ticks = records.select("due").union(commits.select("due"))
    first_tick, last_tick = event_ticks.selectExpr(
        "coalesce(min(due), 0)", "coalesce(max(due), 0)"
    ).first()
    first_tick = max(first_tick, last_tick - retention_seconds // step_seconds)

    tick_key = named_columns(tick=f"greatest(due, {first_tick}L)")
    series = commits.selectExpr(*SERIES_KEYS).distinct()
    end_offsets = (
        records.groupBy(*PARTITION, *tick_key)
        .agg(*named_columns(reached="max(log_offset) + 1"))
        .join(series, list(PARTITION))
    )
    latest_commits = commits.groupBy(*SERIES_KEYS, *tick_key).agg(
        *named_columns(
            commit="struct(max(commit_seq) AS seq, max_by(next_offset, commit_seq) AS next_offset)"
        )
    )
    offset_events = series.selectExpr("*", f"{first_tick}L AS tick")
    for updates in (end_offsets, latest_commits):
        offset_events = offset_events.unionByName(updates, allowMissingColumns=True)

    series_window = f"PARTITION BY {comma_separated(SERIES_KEYS)} ORDER BY tick"
    return (
        offset_events.repartition(get_parallelism(records.sparkSession), *SERIES_KEYS)
        .selectExpr(
            *SERIES_KEYS,
            "tick",
            f"lead(tick, 1, {last_tick + 1}L) OVER ({series_window}) AS next_tick",
            f"max(reached) OVER ({series_window}) AS end_offset",
            f"(max(commit) OVER ({series_window})).next_offset AS committed_offset",
        )
        .filter("tick < next_tick")
        .selectExpr("*", "explode(sequence(tick, next_tick - 1)) AS filled")
        .selectExpr(
            f"timestamp_seconds(filled * {step_seconds}) AS sample_ts",
            *SERIES_KEYS,
            "end_offset",
            "committed_offset",
            f"{at_least_zero('end_offset - committed_offset')} AS consumer_lag",
        )
    )


def compute_group_totals(
    group_samples: DataFrame, exporter: str = MAIN_EXPORTER
) -> DataFrame:
    """Sum lag and committed offsets per consumer group and scrape. Groups without commits are omitted."""
    return (
        clean_samples(group_samples, "committed_offset", exporter=exporter)
        .groupBy("consumer_group", "sample_ts")
        .agg(
            *named_columns(
                total_lag="sum(consumer_lag)",
                committed_total="sum(committed_offset)",
                partitions="count(*)",
            )
        )
    )


def check_lag(
    group_samples: DataFrame, topic_samples: DataFrame, exporter: str = MAIN_EXPORTER
) -> DataFrame:
    """Compare reported lag with the sum of a topic's end offsets minus the sum of all the group's committed offsets.

    The difference is clamped to 0 after summing, so the two values disagree when a committed offset exceeds
    its partition's end offset, or when the group consumes multiple topics.
    """
    group_totals = (
        clean_samples(group_samples, "committed_offset", exporter=exporter)
        .groupBy("consumer_group", "sample_ts")
        .agg(
            *named_columns(
                topics="collect_set(topic)",
                committed_total="sum(committed_offset)",
                reported_lag="sum(consumer_lag)",
            )
        )
        .selectExpr("*", "explode(topics) AS topic")
    )
    topic_totals = (
        clean_samples(topic_samples, "end_offset", exporter=exporter)
        .groupBy("topic", "sample_ts")
        .agg(*named_columns(end_total="sum(end_offset)"))
    )
    computed_lag_expr = at_least_zero("end_total - committed_total")
    return group_totals.join(topic_totals, ["topic", "sample_ts"]).selectExpr(
        "consumer_group",
        "topic",
        "sample_ts",
        "end_total",
        "committed_total",
        f"{computed_lag_expr} AS checked_lag",
        "reported_lag",
        f"{computed_lag_expr} <=> reported_lag AS agrees",
    )


def with_rate(
    samples: DataFrame,
    keys: Sequence[str],
    counter_col: str,
    window_seconds: int = RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Add ``rate``, the per-second increase of a counter over the samples in ``(t - window, t]``.

    A decrease is treated as a counter reset to zero. The rate is not extrapolated: the total increase is divided
    by the time between the first and last samples, and is null if the window has only one sample.
    """
    sliding = SlidingWindows(
        keys, "_micros", back=window_seconds * MICROS_PER_SECOND - 1
    )
    window = sliding.between(-sliding.back, 0)
    with_previous = sliding.spread(
        samples.selectExpr("*", "unix_micros(sample_ts) AS _micros")
    ).selectExpr("*", f"lag({counter_col}) OVER ({sliding.ordered}) AS _earlier")
    increase_expr = f"if({counter_col} < _earlier, {counter_col}, coalesce({counter_col} - _earlier, 0))"
    # Exclude the first sample's increase, which occurred before the window started.
    total_increase_expr = (
        f"sum({increase_expr}) OVER ({window}) - first({increase_expr}) OVER ({window})"
    )
    elapsed_seconds_expr = (
        f"(_micros - first(_micros) OVER ({window})) / {MICROS_PER_SECOND}"
    )
    rates = with_previous.selectExpr(
        "*", f"try_divide({total_increase_expr}, {elapsed_seconds_expr}) AS rate"
    )
    return sliding.gather(rates).drop("_micros", "_earlier")


def compute_commit_rates(
    group_samples: DataFrame,
    window_seconds: int = RATE_WINDOW_SECONDS,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Compute commit throughput per consumer group and scrape by summing per-partition rates."""
    samples = clean_samples(group_samples, "committed_offset", exporter=exporter)
    return _sum_rates(
        with_rate(samples, SERIES_KEYS, "committed_offset", window_seconds),
        "consumer_group",
    )


def compute_produce_rates(
    topic_samples: DataFrame,
    window_seconds: int = RATE_WINDOW_SECONDS,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Compute producer throughput per topic and scrape by summing per-partition rates."""
    samples = clean_samples(topic_samples, "end_offset", exporter=exporter)
    return _sum_rates(
        with_rate(samples, PARTITION, "end_offset", window_seconds), "topic"
    )


def build_dashboard(
    group_samples: DataFrame,
    topic_samples: DataFrame,
    window_seconds: int = RATE_WINDOW_SECONDS,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Combine reported and computed lag, offset totals, and commit and produce rates per group, topic and scrape."""
    committed_offsets = clean_samples(
        group_samples, "committed_offset", exporter=exporter
    )
    end_offsets = clean_samples(topic_samples, "end_offset", exporter=exporter)
    group_totals = (
        with_rate(committed_offsets, SERIES_KEYS, "committed_offset", window_seconds)
        .groupBy("consumer_group", "topic", "sample_ts")
        .agg(
            *named_columns(
                total_lag="sum(consumer_lag)",
                committed_total="sum(committed_offset)",
                commit_per_sec="sum(rate)",
            )
        )
    )
    topic_totals = (
        with_rate(end_offsets, PARTITION, "end_offset", window_seconds)
        .groupBy("topic", "sample_ts")
        .agg(
            *named_columns(
                end_total="sum(end_offset)", produce_per_min="60 * sum(rate)"
            )
        )
    )
    return group_totals.join(topic_totals, ["topic", "sample_ts"], "left").selectExpr(
        "consumer_group",
        "topic",
        "sample_ts",
        "total_lag",
        "committed_total",
        "end_total",
        f"{at_least_zero('end_total - committed_total')} AS checked_lag",
        "commit_per_sec",
        "60 * commit_per_sec AS commit_per_min",
        "produce_per_min",
    )


def estimate_catch_up(
    group_samples: DataFrame, window_seconds: int = 600, exporter: str = MAIN_EXPORTER
) -> DataFrame:
    """Estimate catch-up time per consumer group and topic from the lag drain rate over a trailing window."""
    keys = ["consumer_group", "topic"]
    lag_totals = (
        clean_samples(group_samples, "consumer_lag", exporter=exporter)
        .groupBy(*keys, "sample_ts")
        .agg(*named_columns(total_lag="sum(greatest(consumer_lag, 0))"))
        .selectExpr("*", "unix_micros(sample_ts) AS micros")
    )
    sliding = SlidingWindows(keys, "micros", back=window_seconds * MICROS_PER_SECOND)
    trailing_window = sliding.between(-sliding.back, -1)
    drain_rate_expr = f"(first(total_lag) OVER ({trailing_window}) - total_lag) / ((micros - first(micros) OVER ({trailing_window})) / {MICROS_PER_SECOND})"
    catch_up_seconds_expr = "CASE WHEN total_lag = 0 THEN 0D WHEN drain_per_sec > 0 THEN total_lag / drain_per_sec END"
    return sliding.gather(
        sliding.spread(lag_totals).selectExpr(
            "*", f"{drain_rate_expr} AS drain_per_sec"
        )
    ).selectExpr(
        "* EXCEPT (micros)",
        f"{catch_up_seconds_expr} AS seconds_to_catch_up",
    )


def missed_scrapes(
    topic_samples: DataFrame, scrape_seconds: int = SCRAPE_SECONDS
) -> DataFrame:
    """Find gaps longer than 1.5 scrape intervals in each exporter's series."""
    interval_micros = scrape_seconds * MICROS_PER_SECOND
    time_ordering = ChunkedOrdering(
        ["scrape_job", *PARTITION], ["sample_ts"], period_number("sample_ts", DAY)
    )
    gap_expr = micros_between("earlier.sample_ts", "sample_ts")
    return (
        time_ordering.scan(
            topic_samples.filter("end_offset IS NOT NULL").distinct(),
            earlier=time_ordering.previous("end_offset"),
        )
        .filter(f"{gap_expr} > {interval_micros + interval_micros // 2}")
        .selectExpr(
            *time_ordering.keys,
            "earlier.sample_ts AS last_seen_at",
            "sample_ts AS resumed_at",
            f"({gap_expr} + {interval_micros // 2}) div {interval_micros} - 1 AS missed_scrapes",
            "end_offset - earlier.end_offset AS offset_change",
        )
    )


def hourly_lag(group_samples: DataFrame, exporter: str = MAIN_EXPORTER) -> DataFrame:
    """Compute lag statistics per series and UTC hour. Each window holds one hour of one series (120 scrapes)."""
    keys = [*SERIES_KEYS, "hour_start"]
    rank_window = f"PARTITION BY {comma_separated(keys)} ORDER BY consumer_lag"
    unbounded_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        clean_samples(group_samples, "consumer_lag", exporter=exporter)
        .selectExpr("*", f"{period_start('sample_ts', HOUR)} AS hour_start")
        .selectExpr(
            "*",
            f"100L * row_number() OVER ({rank_window}) >= 95 * count(*) OVER ({unbounded_window}) AS in_tail",
        )
        .groupBy(*keys)
        .agg(
            *named_columns(
                samples="count(*)",
                min_lag="min(consumer_lag)",
                max_lag="max(consumer_lag)",
                mean_lag="avg(consumer_lag)",
                p95_lag="min(consumer_lag) FILTER (WHERE in_tail)",
                last_lag="max_by(consumer_lag, sample_ts)",
                last_committed_offset="max_by(committed_offset, sample_ts)",
            )
        )
    )


def _sum_rates(rates: DataFrame, group_key: str) -> DataFrame:
    return (
        rates.filter("rate IS NOT NULL")
        .groupBy(group_key, "sample_ts")
        .agg(
            *named_columns(
                per_sec="sum(rate)", per_min="60 * sum(rate)", partitions="count(*)"
            )
        )
    )
