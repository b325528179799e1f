"""Exact percentiles of integer values in groups of any size.

Spark's exact percentile functions hold a group's distinct values in one task's memory. This
module counts the rows per value first, then computes cumulative counts in chunks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import named_columns
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr


def summarise_distribution(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute summary statistics and exact percentiles of ``column`` per group.

    Returns:
        The keys, ``row_count``, and over the non-null values: ``value_count``, ``minimum``,
        ``maximum``, ``mean``, and ``p<percentile>``, the value at rank ceil(percentile / 100 * count).
    """
    # Using a single aggregate lets the scan's two reads of the counts reuse the same shuffle exchange.
    value_counts = df.groupBy(*keys, column).agg(*named_columns(row_count="count(*)"))
    cumulative_counts = ChunkedOrdering(
        keys, [column], integer_chunk_expr(column)
    ).scan(
        value_counts.selectExpr("*", f"if({column} IS NULL, 0, row_count) AS weight"),
        reached=RunningAggregate("sum", "weight"),
        beyond=RunningAggregate("sum", "weight", ahead=True, inclusive=False),
    )
    return cumulative_counts.groupBy(*keys).agg(
        *named_columns(
            row_count="sum(row_count)",
            value_count="sum(weight)",
            minimum=f"min({column})",
            maximum=f"max({column})",
            mean=f"try_divide(double(sum(cast({column} AS decimal(19, 0)) * weight)), sum(weight))",
            **{
                f"p{p}": f"min({column}) FILTER (WHERE reached * 100 >= {p} * (reached + beyond))"
                for p in percentiles
            },
        )
    )
