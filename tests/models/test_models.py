"""Tests for model accuracy on held-out time ranges and for leakage of future data."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.support.builders import column, create_df, sample
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import at, read_rows
from wakeline.functions.times import timestamp_literal
from wakeline.models.anomalies import score_periods
from wakeline.models.breach import compute_roc_auc, predict_breaches
from wakeline.models.traffic import forecast_traffic
from wakeline.sources.tables import read_table


def test_forecast_outperforms_naive_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast = forecast_traffic(read_table(spark, data_dir, "log_records"))
    records = read_rows(data_dir, "log_records")
    counts = Counter(
        (row["topic"], row["log_ts"].replace(second=0, microsecond=0))
        for row in records
    )
    minutes = sorted({minute for _, minute in counts})
    previous_minute = dict(zip(minutes[1:], minutes))

    predictions = collect_rows(forecast.predictions)
    mae = np.mean(
        [abs(row["predicted_records"] - row["actual_records"]) for row in predictions]
    )
    baseline_mae = np.mean(
        [
            abs(
                counts[row["topic"], previous_minute[row["minute_start"]]]
                - row["actual_records"]
            )
            for row in predictions
        ]
    )
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (mae, baseline_mae)
    )
    assert mae < 0.95 * baseline_mae


def test_forecast_has_no_leakage_from_target_or_later_minutes(spark, folders):
    records_df = read_table(spark, folders["sample"], "log_records")
    before_df = forecast_traffic(records_df).predictions.drop("actual_records")
    cutoff = timestamp_literal(
        sorted(row["minute_start"] for row in collect_rows(before_df))[30]
    )
    after_df = forecast_traffic(
        records_df.union(records_df.filter(f"log_ts >= {cutoff}")).repartition(5)
    ).predictions
    cutoff_filter = f"minute_start <= {cutoff}"
    assert sorted(
        after_df.drop("actual_records").filter(cutoff_filter).collect()
    ) == sorted(before_df.filter(cutoff_filter).collect())


def test_forecast_is_robust_to_bulk_loads(spark, data_root):
    records_df = read_table(spark, str(data_root / "sf0.1"), "log_records").select(
        "topic", "log_ts"
    )
    early_ts, late_ts = records_df.selectExpr(
        "percentile_approx(unix_seconds(log_ts), array(0.3, 0.9))"
    ).first()[0]
    bulk_df = spark.range(30_000).selectExpr(
        "'cdc-low'", f"timestamp_seconds(if(id % 2 = 0, {early_ts}, {late_ts}))"
    )
    forecast = forecast_traffic(records_df.union(bulk_df))
    assert forecast.error < forecast.baseline_error


def test_constant_traffic_has_zero_forecast_error(spark):
    forecast = forecast_traffic(
        spark.range(1_200).selectExpr(
            "'main' AS topic", "timestamp_seconds(id * 10) AS log_ts"
        )
    )
    assert forecast.error == 0


def test_breach_auc_exceeds_current_lag_baseline(spark, data_root):
    result = predict_breaches(
        read_table(spark, str(data_root / "sf0.1"), "group_samples")
    )
    scores_table = result.scores.toArrow()
    scores, labels = (scores_table[name].to_numpy() for name in ("score", "breached"))
    auc = (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2
    assert result.auc == pytest.approx(auc, abs=1e-4)
    assert auc > max(0.8, result.baseline_auc)
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_breach_scores_have_no_leakage_from_future_samples(spark, folders):
    samples_df = read_table(spark, folders["sample"], "group_samples")
    before_df = predict_breaches(samples_df).scores.drop("breached")
    cutoff = timestamp_literal(min(row["sample_ts"] for row in collect_rows(before_df)))
    increased_lag_df = samples_df.selectExpr(
        "* EXCEPT (consumer_lag)",
        f"consumer_lag + if(sample_ts > {cutoff}, 50, 0) consumer_lag",
    )
    after_df = predict_breaches(increased_lag_df.repartition(5)).scores.drop("breached")
    assert_same_rows(
        collect_rows(after_df), collect_rows(before_df.filter(f"sample_ts <= {cutoff}"))
    )


@pytest.mark.parametrize(
    "cycle",
    [[10, 11], [1] * 30 + [99], list(range(25))],
    ids=["always", "blind", "certain"],
)
def test_degenerate_histories_produce_valid_probabilities(spark, cycle):
    samples = [
        sample(30 * step, consumer_lag=cycle[step % len(cycle)]) for step in range(800)
    ]
    scores = column(
        predict_breaches(create_df(spark, "group_samples", samples)).scores, "score"
    )
    assert scores and all(0 <= score <= 1 for score in scores)


def test_roc_auc_counts_ties_as_half(spark):
    df = create_df(
        spark,
        "hit boolean, value int",
        [(True, 200_000), (True, 1), (False, 1), (False, -70_000)],
    )
    assert compute_roc_auc(df, "hit", up="value", flat="0") == {
        "up": 0.875,
        "flat": 0.5,
    }
    assert compute_roc_auc(df.filter("hit"), "hit", up="value") == {"up": None}


def test_anomalies_are_scored_against_per_series_baseline(spark):
    """Flag the spike on low-traffic partition 0 even though it is far below partition 1's normal lag."""
    rng = random.Random(8)
    group_samples, topic_samples = [], []
    for partition, baseline in ((0, 3), (1, 5_000)):
        committed_offset = end_offset = 0
        for step in range(2_000):
            period = step // 10
            lag = (
                baseline
                * rng.uniform(0.5, 1.5)
                * (40 if (partition, period) == (0, 170) else 1)
            )
            end_offset += rng.randint(baseline, 2 * baseline)
            committed_offset += (
                0
                if (partition, period) == (1, 185)
                else rng.randint(baseline, 2 * baseline)
            )
            group_samples.append(
                sample(
                    30 * step,
                    partition,
                    committed_offset=committed_offset,
                    consumer_lag=int(lag),
                )
            )
            topic_samples.append(sample(30 * step, partition, end_offset=end_offset))
    periods_df = score_periods(
        create_df(spark, "group_samples", group_samples),
        create_df(spark, "topic_samples", topic_samples),
    )
    anomalies = sorted(
        collect_rows(periods_df.filter("is_unusual AND NOT is_training")),
        key=lambda row: -row["score"],
    )
    top_anomalies = {
        (row["log_partition"], row["period_start"], row["cause"])
        for row in anomalies[:2]
    }
    assert top_anomalies == {
        (0, at(170 * 300), "high_lag"),
        (1, at(185 * 300), "low_commits"),
    }
    assert len(anomalies) <= 6
