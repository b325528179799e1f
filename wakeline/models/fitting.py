"""Shared model utilities: chronological train/test splits and conversions to and from Spark ML."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import DAY, period_number
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate
from wakeline.plans.scratch import materialize

TRAINING_SHARE = 0.75

# Floating-point sums across tasks vary slightly between runs; rounding the weights keeps predictions reproducible.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class Timeline:
    """The distinct timestamps of a table, indexed and split into training and test steps.

    Attributes:
        steps: The timestamp column and its zero-based index, ``step``.
        length: Number of steps.
        training_steps: Steps below this index are used for training, the rest for testing.
    """

    steps: DataFrame
    length: int
    training_steps: int


def timeline(
    df: DataFrame, ts_col: str, training_share: float = TRAINING_SHARE
) -> Timeline:
    """Index the distinct values of ``ts_col`` in order and assign the first ``training_share`` to training."""
    time_ordering = ChunkedOrdering([], [ts_col], period_number(ts_col, DAY))
    steps = materialize(
        time_ordering.scan(
            df.select(ts_col).distinct(),
            step=RunningAggregate("sum", "1", inclusive=False),
        ),
        "timeline",
    )
    num_steps = steps.count()
    return Timeline(steps, num_steps, math.floor(training_share * num_steps))


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble the given double columns into a ``features`` vector column."""
    return df.withColumn("features", array_to_vector(F.array(*columns)))


def linear_model_expr(weights: Iterable[float], terms: Sequence[str]) -> str:
    """Render a fitted linear model as a SQL expression, so inference needs only SQL."""
    return " + ".join(
        f"{weight:.{_WEIGHT_DECIMALS}f}D * {term}"
        for weight, term in zip(weights, terms, strict=True)
    )
