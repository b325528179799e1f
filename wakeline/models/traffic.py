"""Forecast each topic's record count for the next minute.

All topics share one linear model. Its features are the topic's own recent counts and the whole log's
recent counts scaled by the topic's typical share. Load tends to rise across all topics together, and
the total is a far less noisy signal than the counts of a small topic.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from wakeline.functions.sql import named_columns
from wakeline.functions.times import MINUTE, period_start
from wakeline.models.fitting import (
    TRAINING_SHARE,
    Timeline,
    timeline,
    linear_model_expr,
    with_features,
)
from wakeline.plans.expand import explode_range
from wakeline.plans.scratch import materialize
from wakeline.plans.sliding import SlidingWindows

FEATURES = ("own_last", "own_recent", "own_usual", "share_of_last", "share_of_recent")
BASELINE_FEATURE = "own_last"

_RECENT_WINDOW_MINUTES = 4
_LONG_WINDOW_MINUTES = 30

# A minute above this multiple of the surrounding traffic is treated as a bulk load, which has no predictive value.
_SPIKE_FACTOR = 20

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Forecast:
    """Test set forecasts, with the mean absolute error of the model and of a baseline that repeats the last count."""

    predictions: DataFrame
    formula: str
    error: float | None
    baseline_error: float | None


def forecast_traffic(
    records: DataFrame, training_share: float = TRAINING_SHARE
) -> Forecast:
    """Fit on the first ``training_share`` of the log's active minutes and forecast the rest one step ahead.

    Falls back to the last count while a spike distorts the moving averages.
    """
    by_minute = records.groupBy(
        "topic", *named_columns(minute_start=period_start("log_ts", MINUTE))
    )
    counts = materialize(by_minute.agg(*named_columns(records="count(*)")), "traffic")
    minute_timeline = timeline(counts, "minute_start", training_share)
    examples = materialize(_build_examples(counts, minute_timeline), "examples")
    is_normal_traffic = "own_usual > 0 AND NOT is_spike AND NOT follows_spike"
    formula = _fit_forecast_model(
        examples.filter(
            f"step < {minute_timeline.training_steps} AND {is_normal_traffic}"
        )
    )

    forecast_expr = f"if(follows_spike, {BASELINE_FEATURE}, greatest({formula}, 0D))"
    test_examples = examples.filter(f"step >= {minute_timeline.training_steps}")
    predictions = test_examples.selectExpr(
        "topic",
        "minute_start",
        "actual_records",
        f"{forecast_expr} AS predicted_records",
    )
    return Forecast(predictions, formula, *_compute_mae(test_examples, forecast_expr))


def _build_examples(counts: DataFrame, minute_timeline: Timeline) -> DataFrame:
    """Build one example per topic and active minute, with features computed from earlier minutes only."""
    totals = (
        counts.groupBy("minute_start")
        .agg(*named_columns(total="sum(records)"))
        .join(minute_timeline.steps, "minute_start")
    )
    dense_counts = (
        explode_range(
            counts.select("topic").distinct(),
            "step",
            "0",
            str(minute_timeline.length - 1),
        )
        .join(totals, "step")
        .join(counts, ["topic", "minute_start"], "left")
        .selectExpr(
            "topic",
            "minute_start",
            "step",
            "total",
            "coalesce(records, 0) AS actual_records",
        )
    )
    windows = SlidingWindows(["topic"], "step", back=_LONG_WINDOW_MINUTES)
    last_window, recent_window, long_window = (
        f"OVER ({windows.between(-length, -1)})"
        for length in (1, _RECENT_WINDOW_MINUTES, _LONG_WINDOW_MINUTES)
    )
    topic_share = f"sum(actual_records) {long_window} / sum(total) {long_window}"
    feature_exprs = {
        "own_last": f"avg(actual_records) {last_window}",
        "own_recent": f"avg(actual_records) {recent_window}",
        "own_usual": f"avg(actual_records) {long_window}",
        "share_of_last": f"{topic_share} * avg(total) {last_window}",
        "share_of_recent": f"{topic_share} * avg(total) {recent_window}",
    }
    mean_excluding_peak = f"try_divide(sum(total) {long_window} - max(total) {long_window}, count(*) {long_window} - 1)"
    examples = windows.spread(dense_counts).selectExpr(
        "*",
        *(f"coalesce({feature_exprs[name]}, 0D) AS {name}" for name in FEATURES),
        f"coalesce(total > {_SPIKE_FACTOR} * avg(total) {long_window}, false) AS is_spike",
        f"coalesce(max(total) {long_window} > {_SPIKE_FACTOR} * {mean_excluding_peak}, false) AS follows_spike",
    )
    return windows.gather(examples)


def _fit_forecast_model(training_examples: DataFrame) -> str:
    """Fit the forecast model and return it as a SQL expression.

    Logs a warning and returns the baseline if the training labels do not vary or the model does not outperform it.
    """
    if not training_examples.selectExpr(
        "min(actual_records) < max(actual_records)"
    ).first()[0]:
        logger.warning(
            "no two training minutes differ in their traffic, so the forecast repeats the last count"
        )
        return BASELINE_FEATURE
    vectors = with_features(training_examples, FEATURES)
    regression = LinearRegression(
        labelCol="actual_records",
        weightCol="weight",
        fitIntercept=False,
        regParam=0.01,
        solver="normal",
    )
    # The first fit is weighted because a count's variance grows with its mean. The second weights each example
    # by its inverse absolute residual, which moves the loss from squared towards absolute error.
    weight_expr = "1 / (own_recent + own_usual + 2)"
    for _ in range(2):
        formula = linear_model_expr(
            regression.fit(
                vectors.selectExpr("*", f"{weight_expr} AS weight")
            ).coefficients,
            FEATURES,
        )
        weight_expr = f"1 / greatest(abs({formula} - actual_records), 1)"
    model_mae, baseline_mae = _compute_mae(training_examples, formula)
    if model_mae < baseline_mae:
        return formula
    logger.warning(
        "the fitted model does no better than repeating the last count, so the forecast does that"
    )
    return BASELINE_FEATURE


def _compute_mae(
    examples: DataFrame, forecast_expr: str
) -> tuple[float | None, float | None]:
    """Return the mean absolute error of the forecast and of the baseline."""
    return tuple(
        examples.selectExpr(
            *(
                f"avg(abs({prediction} - actual_records))"
                for prediction in (forecast_expr, BASELINE_FEATURE)
            )
        ).first()
    )
