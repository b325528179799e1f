"""Detect lag and throughput anomalies using each series' historical baseline instead of a fixed threshold."""

from pyspark.sql import DataFrame

from wakeline.functions.sql import at_least_zero, comma_separated, named_columns
from wakeline.functions.times import period_start
from wakeline.models.fitting import TRAINING_SHARE, timeline
from wakeline.operators.monitoring import MAIN_EXPORTER, clean_samples, with_rate
from wakeline.plans.groups import join_totals
from wakeline.plans.scratch import materialize
from wakeline.schemas import PARTITION, SERIES_KEYS

# Monitored metric columns, keyed by the signal name reported in ``cause``.
SIGNALS = {"lag": "mean_lag", "commits": "commit_per_min", "traffic": "produce_per_min"}

# Distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Minimum spread on the log scale, so a single record cannot trigger an anomaly in a constant series.
_MIN_SPREAD = 0.25


def score_periods(
    group_samples: DataFrame,
    topic_samples: DataFrame,
    period_seconds: int = 300,
    false_positive_rate: float = 0.01,
    training_share: float = TRAINING_SHARE,
    exporter: str = MAIN_EXPORTER,
) -> DataFrame:
    """Score every period of every series and flag anomalies.

    The first ``training_share`` of the periods is used to estimate each signal's median and spread per series,
    on a log scale; both are robust to incidents in the training data. A period's ``score`` is the largest
    absolute robust z-score among its signals, and ``cause`` names that signal and its direction. ``threshold``
    is also fitted: it is the score exceeded by only ``false_positive_rate`` of the training periods. A series
    with no training data has a null score and is not flagged.
    """
    periods = materialize(
        _aggregate_by_period(group_samples, topic_samples, period_seconds, exporter),
        "periods",
    )
    period_timeline = timeline(periods, "period_start", training_share)
    periods = periods.join(period_timeline.steps, "period_start").selectExpr(
        "*", f"step < {period_timeline.training_steps} AS is_training"
    )

    log1p_exprs = {
        name: f"log1p({at_least_zero(column)})" for name, column in SIGNALS.items()
    }
    deciles = {
        name: f"percentile_approx({expr}, array(0.1, 0.5, 0.9))"
        for name, expr in log1p_exprs.items()
    }
    baselines = (
        periods.filter("is_training")
        .groupBy(*SERIES_KEYS)
        .agg(*named_columns(**deciles))
    )

    def build_score_expr(name: str) -> str:
        z_score = f"({log1p_exprs[name]} - {name}[1]) / greatest(({name}[2] - {name}[0]) / {_INTERDECILE_RANGE_SIGMAS}, {_MIN_SPREAD})"
        return f"struct(abs({z_score}) AS score, if({z_score} < 0, 'low_{name}', 'high_{name}') AS cause)"

    scored = join_totals(periods, baselines, SERIES_KEYS, "left").selectExpr(
        "*", f"greatest({comma_separated(map(build_score_expr, SIGNALS))}) AS worst"
    )
    threshold = scored.filter("is_training").selectExpr(
        f"percentile_approx(worst.score, {1 - false_positive_rate})"
    )
    return scored.withColumn("threshold", threshold.scalar()).selectExpr(
        *SERIES_KEYS,
        "period_start",
        "is_training",
        *SIGNALS.values(),
        *(f"expm1({name}[1]) AS normal_{column}" for name, column in SIGNALS.items()),
        "worst.score",
        "threshold",
        "coalesce(worst.score > threshold, false) AS is_unusual",
        "CASE WHEN worst.score > threshold THEN worst.cause END AS cause",
    )


def _aggregate_by_period(
    group_samples: DataFrame,
    topic_samples: DataFrame,
    period_seconds: int,
    exporter: str,
) -> DataFrame:
    period_cols = named_columns(period_start=period_start("sample_ts", period_seconds))
    consumer_metrics = (
        with_rate(
            clean_samples(group_samples, "committed_offset", exporter=exporter),
            SERIES_KEYS,
            "committed_offset",
        )
        .groupBy(*SERIES_KEYS, *period_cols)
        .agg(
            *named_columns(
                mean_lag="avg(consumer_lag)", commit_per_min="60 * avg(rate)"
            )
        )
    )
    producer_metrics = (
        with_rate(
            clean_samples(topic_samples, "end_offset", exporter=exporter),
            PARTITION,
            "end_offset",
        )
        .groupBy(*PARTITION, *period_cols)
        .agg(*named_columns(produce_per_min="60 * avg(rate)"))
    )
    return consumer_metrics.join(producer_metrics, [*PARTITION, "period_start"], "left")
