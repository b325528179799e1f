"""Predict whether a partition's lag is about to exceed the alert threshold."""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.functions.times import MICROS_PER_SECOND, MINUTE
from wakeline.models.fitting import (
    TRAINING_SHARE,
    timeline,
    linear_model_expr,
    with_features,
)
from wakeline.operators.incidents import ALERT_LAG_THRESHOLD
from wakeline.operators.monitoring import MAIN_EXPORTER, clean_samples
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr
from wakeline.plans.scratch import materialize
from wakeline.plans.sliding import SlidingWindows
from wakeline.schemas import SERIES_KEYS

FEATURES = (
    "level",
    "has_lag",
    "recent_level",
    "usual_level",
    "usual_peak",
    "usually_behind",
)

_RECENT_WINDOW_MICROS = 2 * MINUTE * MICROS_PER_SECOND
_LONG_WINDOW_MICROS = 20 * MINUTE * MICROS_PER_SECOND

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BreachScores:
    """Test set scores, with the ROC AUC of the model and of a baseline that ranks by current lag."""

    scores: DataFrame
    formula: str
    auc: float | None
    baseline_auc: float | None


def predict_breaches(
    group_samples: DataFrame,
    threshold: int = ALERT_LAG_THRESHOLD,
    horizon_seconds: int = 300,
    training_share: float = TRAINING_SHARE,
    exporter: str = MAIN_EXPORTER,
) -> BreachScores:
    """Fit a logistic model on the first ``training_share`` of the scrapes and score the remaining examples.

    An example is a sample at or below the threshold that has a later sample within the horizon. Examples whose
    horizon overlaps the test period are excluded from training to prevent label leakage.
    """
    samples = clean_samples(group_samples, "consumer_lag", exporter=exporter)
    scrape_timeline = timeline(samples, "sample_ts", training_share)
    test_steps = scrape_timeline.steps.filter(
        f"step >= {scrape_timeline.training_steps}"
    )
    test_start = test_steps.selectExpr(
        "coalesce(unix_micros(min(sample_ts)), 0)"
    ).first()[0]

    horizon_micros = horizon_seconds * MICROS_PER_SECOND
    examples = materialize(_build_examples(samples, threshold, horizon_micros), "cases")
    formula = _fit_logistic_model(
        examples.filter(f"micros + {horizon_micros} < {test_start}")
    )
    test_examples = examples.filter(f"micros >= {test_start}").selectExpr(
        "*", f"{formula} AS score"
    )
    auc_by_ranking = compute_roc_auc(
        test_examples, "breached", model="score * 1e9", baseline="consumer_lag"
    )
    scores = test_examples.select(*SERIES_KEYS, "sample_ts", "breached", "score")
    return BreachScores(
        scores, formula, auc_by_ranking.get("model"), auc_by_ranking.get("baseline")
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, **rankings: str
) -> dict[str, float | None]:
    """Compute ROC AUC per integer ranking: the probability that a positive outranks a negative, with ties counting half."""
    stack_args = comma_separated(
        f"'{name}', bigint({ranking})" for name, ranking in rankings.items()
    )
    label_counts = (
        df.selectExpr(
            label_col, f"stack({len(rankings)}, {stack_args}) AS (ranking, value)"
        )
        .groupBy("ranking", "value")
        .agg(
            *named_columns(
                hits=f"count_if({label_col})", misses=f"count_if(NOT {label_col})"
            )
        )
    )
    value_ordering = ChunkedOrdering(
        ["ranking"], ["value"], integer_chunk_expr("value")
    )
    ranked = value_ordering.scan(
        label_counts, below=RunningAggregate("sum", "misses", inclusive=False)
    )
    auc_expr = (
        "try_divide(sum(hits * (below + misses / 2)), double(sum(hits)) * sum(misses))"
    )
    return dict(ranked.groupBy("ranking").agg(*named_columns(area=auc_expr)).collect())


def _build_examples(
    samples: DataFrame, threshold: int, horizon_micros: int
) -> DataFrame:
    windows = SlidingWindows(
        SERIES_KEYS, "micros", back=_LONG_WINDOW_MICROS, ahead=horizon_micros
    )
    recent_window = windows.between(-_RECENT_WINDOW_MICROS, 0)
    long_window = windows.between(-_LONG_WINDOW_MICROS, 0)
    normalized_lag = f"least(greatest(consumer_lag, 0) / {max(threshold, 1)}, 2)"
    normalized_samples = samples.selectExpr(
        "*", "unix_micros(sample_ts) AS micros", f"{normalized_lag} AS level"
    )
    examples = windows.spread(normalized_samples).selectExpr(
        "*",
        "double(consumer_lag > 0) AS has_lag",
        f"avg(level) OVER ({recent_window}) AS recent_level",
        f"avg(level) OVER ({long_window}) AS usual_level",
        f"max(level) OVER ({long_window}) AS usual_peak",
        f"avg(double(consumer_lag > 0)) OVER ({long_window}) AS usually_behind",
        f"max(consumer_lag) OVER ({windows.between(1, horizon_micros)}) > {threshold} AS breached",
    )
    return windows.gather(examples).filter(
        f"consumer_lag <= {threshold} AND breached IS NOT NULL"
    )


def _fit_logistic_model(training_examples: DataFrame) -> str:
    """Return the breach probability as a SQL expression. If either class is missing, score by current lag instead."""
    if not training_examples.selectExpr("min(breached) < max(breached)").first()[0]:
        logger.warning(
            "the training cases lack one of the two outcomes, so scores only rank by the current lag"
        )
        return "1 / (1 + exp(3 - 4 * level))"
    vectors = with_features(training_examples, FEATURES).selectExpr(
        "features", "double(breached) AS label"
    )
    # Newton's method converges in a few passes over the data, whereas gradient descent would need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=8, tol=0.01
    ).fit(vectors)
    return f"1 / (1 + exp(-({linear_model_expr([model.intercept, *model.coefficients], ['1', *FEATURES])})))"
