"""Tests for approximate aggregations on inputs that exceed sketch capacity."""

import pytest

from wakeline.operators.ingest_health import (
    estimate_latencies,
    estimate_distinct_customers,
)


def test_distinct_customer_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    landed_df = spark.range(0, 120_000, 1, 3).selectExpr(
        "'CUSTOMERS' AS source_table",
        "timestamp_seconds(id div 60000 * 86400) AS iceberg_written_at",
        "string(NULL) AS before_json",
        "to_json(named_struct('id', string(id % 80000))) AS after_json",
    )

    def collect_estimates(df):
        return [
            (row.day_customers, row.week_customers)
            for row in estimate_distinct_customers(df).sort("write_date").collect()
        ]

    estimates = collect_estimates(landed_df)
    assert estimates == [
        pytest.approx((60_000, 60_000), rel=0.03),
        pytest.approx((60_000, 80_000), rel=0.03),
    ]
    assert collect_estimates(landed_df.union(landed_df).repartition(7)) == estimates


def test_latency_percentiles_stay_within_rank_error_across_many_partitions(spark):
    landed_df = spark.range(1, 1_000_001, 1, 40).selectExpr(
        "'main' AS kafka_topic",
        "timestamp_millis(0) AS iceberg_written_at",
        "timestamp_millis(-id) AS event_ts",
    )
    estimates = [
        (row.p50_ms, row.p95_ms, row.p99_ms)
        for row in estimate_latencies(landed_df).collect()
    ]
    assert estimates == [pytest.approx((500_000, 950_000, 990_000), abs=200)] * 3
