"""Jobs for offset time series: dashboard panels, incident detection and metrics maintenance.

Panels cover all consumer groups and topics unless filtered by the ``group`` or ``topic`` setting.
"""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import incidents, monitoring
from wakeline.plans.scratch import scratch_path
from wakeline.schemas import HOURLY_LAG, to_ddl
from wakeline.sources.merged_table import PeriodTable
from wakeline.sources.tables import read_table


def offset_samples(
    spark: SparkSession,
    data_dir: str,
    step_seconds: int = monitoring.SCRAPE_SECONDS,
    topic_pattern: str | None = None,
    group_pattern: str | None = None,
) -> DataFrame:
    """Rebuild the log end offset, committed offset and lag time series from the log and its commits.

    Returns one row per sample time, group and partition, including idle intervals, for up to the seven-day retention
    period. Values are null until the first record or commit. The patterns are regular expressions.
    """
    records = read_table(spark, data_dir, "log_records")
    commits = read_table(spark, data_dir, "offset_commits")
    return monitoring.sample_offsets(
        records, commits, step_seconds, topic_pattern, group_pattern
    )


def lag_dashboard(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Build all six monitoring panels for each group, topic and scrape.

    The panels are reported lag, committed offset, commit rate per second and per minute, produce rate, and lag
    recomputed from the summed end offsets and committed offsets. Rates use a trailing two-minute window.
    """
    samples = (
        read_table(spark, data_dir, name) for name in ("group_samples", "topic_samples")
    )
    return _filter_panel(
        monitoring.build_dashboard(*samples), consumer_group=group, topic=topic
    )


def group_lag(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Compute each group's total lag and total committed offset over time.

    Returns one row per group and scrape, covering the partitions where the group has commits. Lag values are summed
    as reported by the exporter, including negative values.
    """
    return _filter_panel(
        monitoring.compute_group_totals(read_table(spark, data_dir, "group_samples")),
        consumer_group=group,
    )


def committed_total(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Return the panel showing the sum of each group's committed offsets."""
    return group_lag(spark, data_dir, group).select(
        "consumer_group", "sample_ts", "committed_total"
    )


def lag_check(
    spark: SparkSession,
    data_dir: str,
    group: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Compare reported lag with a topic's summed end offsets minus a group's summed committed offsets.

    Returns one row per group, topic and scrape. A mismatch can indicate an exporter error, but also occurs when the
    group consumes multiple topics or is missing a partition.
    """
    samples = (
        read_table(spark, data_dir, name) for name in ("group_samples", "topic_samples")
    )
    return _filter_panel(
        monitoring.check_lag(*samples), consumer_group=group, topic=topic
    )


def commit_rate(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Compute each group's commit throughput per second and per minute over a trailing two-minute window.

    Rates are computed per partition and then summed. An offset decrease is treated as a counter reset to zero, and a
    partition needs at least two samples to have a rate.
    """
    return _filter_panel(
        monitoring.compute_commit_rates(read_table(spark, data_dir, "group_samples")),
        consumer_group=group,
    )


def commit_rate_per_sec(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Return the panel showing each group's commit throughput in messages per second."""
    return commit_rate(spark, data_dir, group).select(
        "consumer_group", "sample_ts", "per_sec"
    )


def commit_rate_per_min(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """Return the panel showing each group's commit throughput in messages per minute."""
    return commit_rate(spark, data_dir, group).select(
        "consumer_group", "sample_ts", "per_min"
    )


def produce_rate_per_min(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Compute each topic's produce rate in messages per minute over a trailing two-minute window.

    Applies the same calculation as ``commit_rate`` to the partitions' end offsets.
    """
    return _filter_panel(
        monitoring.compute_produce_rates(read_table(spark, data_dir, "topic_samples")),
        topic=topic,
    ).drop("per_sec")


def lag_alerts(
    spark: SparkSession, data_dir: str, threshold: int = incidents.ALERT_LAG_THRESHOLD
) -> DataFrame:
    """Find episodes where a group's lag on a partition exceeded a threshold for at least two minutes.

    Returns one row per episode, with its peak lag and whether it is still open. An episode ends on a sample at or
    below the threshold, or a gap of more than two minutes between samples.
    """
    return incidents.find_lag_episodes(
        read_table(spark, data_dir, "group_samples"), threshold
    )


def stalled_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two minutes where a group's committed offset was unchanged despite pending records.

    This distinguishes stalled consumers from slow ones. An idle partition with no lag is not considered stalled.
    ``lag_growth`` is the increase in lag during the stall.
    """
    return incidents.find_stalls(read_table(spark, data_dir, "group_samples"))


def catch_up_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate at each scrape whether a group's backlog is shrinking and when the group will catch up.

    The rate is measured per group and topic over the last ten minutes. No estimate is produced unless lag is
    decreasing.
    """
    return monitoring.estimate_catch_up(read_table(spark, data_dir, "group_samples"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the monitoring data and measure the traffic during each gap.

    Returns one row per pair of consecutive samples in an exporter's series that are more than 45 seconds apart. A
    flat chart during a gap does not imply there was no traffic.
    """
    return monitoring.missed_scrapes(read_table(spark, data_dir, "topic_samples"))


def lag_hourly_rollup(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Downsample lag into the hourly table at ``path`` (a new table by default).

    Returns one row per series and UTC hour, with the range, mean and 95th percentile of lag and the latest values.
    Reruns overwrite the hours they cover. The rollup is about 1% of the raw samples, so it is cheap to keep for years.
    """
    table = PeriodTable(
        spark,
        path or scratch_path(spark, "hourly-lag"),
        to_ddl(HOURLY_LAG),
        "hour_start",
    )
    table.replace(monitoring.hourly_lag(read_table(spark, data_dir, "group_samples")))
    return table.read()


def _filter_panel(panel: DataFrame, **filters: str | None) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            panel = panel.filter(panel[column] == value)
    return panel
