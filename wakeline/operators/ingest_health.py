"""Ingestion health metrics from the change table: latency, batch statistics, late arrivals and volume."""

from pyspark.sql import DataFrame

from wakeline.functions.images import with_customer
from wakeline.functions.sql import named_columns
from wakeline.functions.times import DAY, millis_between, period_number, utc_date
from wakeline.operators.changes import deduplicate_by_position
from wakeline.plans.ordered import ChunkedOrdering
from wakeline.plans.percentiles import summarise_distribution
from wakeline.schemas import POSITION_KEYS

WRITE_DATE = f"{utc_date('iceberg_written_at')} AS write_date"
EVENT_DATE = f"{utc_date('event_ts')} AS event_date"

_LATENCY_EXPR = millis_between("event_ts", "iceberg_written_at")


def compute_latencies(landed: DataFrame) -> DataFrame:
    """Compute exact end-to-end, source-to-log and log-to-table latency per topic and write date."""
    source_to_log_expr = millis_between("event_ts", "kafka_timestamp")
    log_to_table_expr = millis_between("kafka_timestamp", "iceberg_written_at")
    stage_latencies = (
        deduplicate_by_position(landed)
        .filter("event_ts IS NOT NULL")
        .selectExpr(
            "kafka_topic",
            WRITE_DATE,
            f"stack(3, 'all', {_LATENCY_EXPR}, 'log', {source_to_log_expr}, 'table', {log_to_table_expr}) AS (leg, ms)",
        )
    )

    def build_metric_expr(stage: str, metric: str) -> str:
        return f"max({metric}) FILTER (WHERE leg = '{stage}')"

    return (
        summarise_distribution(
            stage_latencies, ["kafka_topic", "write_date", "leg"], "ms", [50, 95]
        )
        .groupBy("kafka_topic", "write_date")
        .agg(
            *named_columns(
                changes=build_metric_expr("all", "value_count"),
                min_ms=build_metric_expr("all", "minimum"),
                max_ms=build_metric_expr("all", "maximum"),
                mean_ms=build_metric_expr("all", "mean"),
                p50_ms=build_metric_expr("all", "p50"),
                p95_ms=build_metric_expr("all", "p95"),
                p95_to_log_ms=build_metric_expr("log", "p95"),
                p95_to_table_ms=build_metric_expr("table", "p95"),
            )
        )
    )


def estimate_latencies(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per topic and write date, per topic and overall, within 1 / accuracy rank error."""
    return (
        landed.filter("event_ts IS NOT NULL")
        .selectExpr("kafka_topic", WRITE_DATE, f"{_LATENCY_EXPR} AS ms")
        .rollup("kafka_topic", "write_date")
        .agg(
            *named_columns(
                landed_rows="count(*)",
                found=f"percentile_approx(ms, array(0.5, 0.95, 0.99), {accuracy})",
            )
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found[0] AS p50_ms",
            "found[1] AS p95_ms",
            "found[2] AS p99_ms",
        )
    )


def compute_batch_statistics(landed: DataFrame) -> DataFrame:
    """Compute each batch's size, partition count, event time range, replayed rows and time since the previous batch."""
    batches = (
        landed.groupBy(
            "iceberg_written_at",
            "kafka_topic",
            "kafka_partition",
            *named_columns(day=utc_date("event_ts")),
        )
        .agg(
            *named_columns(
                rows="count(*)", earliest="min(event_ts)", latest="max(event_ts)"
            )
        )
        .groupBy("iceberg_written_at")
        .agg(
            *named_columns(
                landed_rows="sum(rows)",
                partitions="count(DISTINCT kafka_topic, kafka_partition)",
                first_event_ts="min(earliest)",
                last_event_ts="max(latest)",
                event_days="count(DISTINCT day)",
            )
        )
    )
    new_row_counts = (
        landed.groupBy(*POSITION_KEYS, "iceberg_written_at")
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*POSITION_KEYS)
        .agg(
            *named_columns(
                iceberg_written_at="min(iceberg_written_at)",
                copies="min_by(copies, iceberg_written_at)",
            )
        )
        .groupBy("iceberg_written_at")
        .agg(*named_columns(fresh_rows="sum(copies)"))
    )
    time_ordering = ChunkedOrdering(
        [], ["iceberg_written_at"], period_number("iceberg_written_at", DAY)
    )
    return (
        time_ordering.scan(batches, earlier=time_ordering.previous())
        .join(new_row_counts, "iceberg_written_at", "left")
        .selectExpr(
            "iceberg_written_at",
            "landed_rows",
            "landed_rows - coalesce(fresh_rows, 0) AS replayed_rows",
            "partitions",
            "first_event_ts",
            "last_event_ts",
            "event_days",
            f"{millis_between('earlier.iceberg_written_at', 'iceberg_written_at')} AS since_previous_ms",
        )
    )


def compute_daily_completeness(landed: DataFrame) -> DataFrame:
    """Compute each event date's cumulative completeness by write date. Windows hold one row per write date."""
    running_window = "PARTITION BY event_date ORDER BY write_date"
    unbounded_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        deduplicate_by_position(landed)
        .filter("event_ts IS NOT NULL")
        .selectExpr(EVENT_DATE, WRITE_DATE, "iceberg_written_at")
        .groupBy("event_date", "write_date")
        .agg(
            *named_columns(
                changes="count(*)", batches="count(DISTINCT iceberg_written_at)"
            )
        )
        .selectExpr(
            "event_date",
            "write_date",
            "datediff(write_date, event_date) AS days_late",
            "changes",
            "batches",
            f"sum(changes) OVER ({running_window}) / sum(changes) OVER ({unbounded_window}) AS complete_share",
        )
    )


def estimate_distinct_customers(
    landed: DataFrame, trailing_days: int = 7, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct customers per source table for each write date and its trailing window.

    A single table scan builds one theta sketch per day, and these are unioned for the trailing counts. At the
    default sketch size, the standard error is 0.8% and counts below 16,384 are exact.
    """
    daily_sketches = (
        with_customer(landed)
        .filter("customer_id IS NOT NULL")
        .selectExpr("source_table", WRITE_DATE, "xxhash64(customer_id) AS customer")
        .groupBy("source_table", "write_date")
        .agg(
            *named_columns(
                rows="count(*)", sketch=f"theta_sketch_agg(customer, {sketch_bits})"
            )
        )
    )
    sketch_union_expr = f"theta_union_agg(sketch, {sketch_bits})"
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {trailing_days - 1})) AS age"
        )
        .groupBy("source_table", *named_columns(write_date="date_add(write_date, age)"))
        .agg(
            *named_columns(
                landed_rows="sum(rows) FILTER (WHERE age = 0)",
                day_customers=f"theta_sketch_estimate({sketch_union_expr} FILTER (WHERE age = 0))",
                week_customers=f"theta_sketch_estimate({sketch_union_expr})",
            )
        )
        .filter("landed_rows IS NOT NULL")
    )
