"""Runs of consecutive rows (gaps and islands) in series of any length."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.functions.times import DAY, micros_between, period_number


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    *,
    start: str,
    max_gap_micros: int,
    measures: Mapping[str, tuple[str, str]],
    end: str | None = None,
    state: str = "true",
) -> DataFrame:
    """Merge consecutive rows that have the same ``state`` and are at most ``max_gap_micros`` apart.

    The first pass finds runs within each day. Only each day's first and last run, so at most two per
    key and day, are then considered for merging across days.

    Args:
        start: Row timestamp. Must be unique within a key.
        end: End timestamp for rows that represent an interval; intervals must not overlap.
        measures: ``{name: (function, expression)}``, where the function is ``sum``, ``min`` or ``max``.

    Returns:
        One row per run: the keys, ``state``, ``started_at``, ``ended_at``, the measures, and
        ``is_last`` for the final run of a key.
    """
    agg_functions = {name: function for name, (function, _) in measures.items()}
    intervals = df.selectExpr(
        *keys,
        f"{period_number(start, DAY)} AS _part",
        f"{state} AS state",
        f"{start} AS started_at",
        f"{end or start} AS ended_at",
        "true AS is_first",
        "true AS is_last",
        *(f"{expression} AS {name}" for name, (_, expression) in measures.items()),
    )
    daily_runs = _merge_adjacent_runs(intervals, keys, max_gap_micros, agg_functions)
    regrouped_runs = daily_runs.selectExpr(
        "* EXCEPT (_part)", "if(is_first OR is_last, NULL, _part) AS _part"
    )
    return _merge_adjacent_runs(
        regrouped_runs, keys, max_gap_micros, agg_functions
    ).drop("_part", "is_first")


def _merge_adjacent_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_micros: int,
    agg_functions: Mapping[str, str],
) -> DataFrame:
    """Merge adjacent intervals per ``_part``. Only an interval that was first in its previous ``_part`` can extend a run."""
    window = f"PARTITION BY {comma_separated([*keys, '_part'])} ORDER BY started_at"
    gap_expr = micros_between(f"lag(ended_at) OVER ({window})", "started_at")
    flagged = intervals.selectExpr(
        "*",
        f"is_first AND state <=> lag(state) OVER ({window}) AND {gap_expr} <= {max_gap_micros} AS _extends",
        f"lag(started_at) OVER ({window}) IS NULL AS _opens",
        f"lead(started_at) OVER ({window}) IS NULL AS _closes",
    )
    return (
        flagged.selectExpr(
            "*",
            f"sum(if(_extends, 0, 1)) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _run",
        )
        .groupBy(*keys, "_part", "_run", "state")
        .agg(
            *named_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                is_first="bool_or(is_first AND _opens)",
                is_last="bool_or(is_last AND _closes)",
                **{
                    name: f"{function}({name})"
                    for name, function in agg_functions.items()
                },
            )
        )
        .drop("_run")
    )
