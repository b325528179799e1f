"""Running aggregates over ordered groups of any size.

A standard window processes each key in a single task. This module splits a key's rows into
consecutive chunks, evaluates the window per chunk, and joins in the other chunks' contribution as
one pre-aggregated row per chunk. The result is identical to that of the standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.plans.scratch import materialize

# Chunks of 65,536 consecutive values, for sort columns that hold distinct integers.
CHUNK_BITS = 16

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``sum``, ``min`` or ``max`` of an expression over the preceding rows.

    Attributes:
        ahead: Aggregate the following rows instead.
        inclusive: Include the current row. For an empty frame, ``sum`` is 0 and the others are null.
    """

    function: str
    value: str
    ahead: bool = False
    inclusive: bool = True


@dataclass(frozen=True)
class ChunkedOrdering:
    """Specification of how rows are grouped, sorted and split into chunks.

    Attributes:
        keys: Grouping columns; empty for a single global ordering.
        order: Sort columns within a group, ascending with nulls first.
        chunk: Expression that is non-decreasing in that order, with a bounded number of rows per value.
        is_split: Set by ``assign_range_chunks``: a column that is true for the few groups that may span chunks.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: str
    is_split: str | None = None

    def previous(self, *columns: str) -> RunningAggregate:
        """Build a ``lag``-like aggregate: a struct of the previous row's sort columns and ``columns``."""
        return RunningAggregate(
            "max",
            f"struct({comma_separated([*self.order, *columns])})",
            inclusive=False,
        )

    def following(self, *columns: str) -> RunningAggregate:
        """Build a ``lead``-like aggregate: a struct of the next row's sort columns and ``columns``."""
        return RunningAggregate(
            "min",
            f"struct({comma_separated([*self.order, *columns])})",
            ahead=True,
            inclusive=False,
        )

    def scan(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to every row."""
        partition_expr = f"struct({comma_separated([*self.keys, '_chunk'])}) AS _part"
        chunked = rows.selectExpr("*", f"{self.chunk} AS _chunk")
        # Partitioning by the flag lets Spark push a later scan's filter on it down through this window.
        partition_columns = ["_part", self.is_split] if self.is_split else ["_part"]

        total_exprs = {}
        carry_exprs = []
        local_exprs = []
        combined_exprs = []
        for name, aggregate in aggregates.items():
            total_column = f"_total_{name}"
            carry_column = f"_carry_{name}"
            local_column = f"_own_{name}"
            total_exprs[total_column] = f"{aggregate.function}({aggregate.value})"
            cross_chunk_window = _build_window_spec(
                self.keys, ["_chunk"], aggregate.ahead, inclusive=False
            )
            local_window = _build_window_spec(
                partition_columns, self.order, aggregate.ahead, aggregate.inclusive
            )
            carry_exprs.append(
                f"{aggregate.function}({total_column}) OVER ({cross_chunk_window}) AS {carry_column}"
            )
            local_exprs.append(
                f"{total_exprs[total_column]} OVER ({local_window}) AS {local_column}"
            )
            combined_exprs.append(
                f"{_COMBINE_TEMPLATES[aggregate.function].format(carry_column, local_column)} AS {name}"
            )

        cross_chunk_rows = chunked.filter(self.is_split) if self.is_split else chunked
        carry_totals = (
            cross_chunk_rows.groupBy(*self.keys, "_chunk")
            .agg(*named_columns(**total_exprs))
            .selectExpr(partition_expr, *carry_exprs)
        )
        if self.is_split:
            # Small enough to broadcast: only the first and last group of each range partition can be split.
            carry_totals = carry_totals.hint("broadcast")
        # Without a broadcast, the join reuses the window's `_part` partitioning, so rows are shuffled once either way.
        return (
            chunked.selectExpr("*", partition_expr)
            .selectExpr("*", *local_exprs)
            .join(carry_totals, "_part", "left")
            .selectExpr(*rows.columns, *combined_exprs)
        )


def integer_chunk_expr(order_expr: str) -> str:
    """Build the chunk expression for an ordering by distinct integers, such as offsets or sequence numbers."""
    return f"shiftright({order_expr}, {CHUNK_BITS})"


def assign_range_chunks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, ChunkedOrdering]:
    """Range-partition rows into chunks of roughly equal size when their distribution is unknown.

    Spark picks range boundaries by sampling, so the rows are materialized with their partition id to
    keep the chunks stable across later stages and retries. Returns the rows, with two helper columns
    added, and their ``ChunkedOrdering``.
    """
    key_expr = f"struct({comma_separated(keys)})"
    partitioned = rows.repartitionByRange(*keys, *order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    materialized = materialize(partitioned, "ranges")
    # Only the last key of a range can continue into the next one, so this has at most one row per range.
    split_keys = (
        materialized.groupBy("_range")
        .agg(*named_columns(_key=f"max({key_expr})"))
        .selectExpr("_key", "true AS _split")
    )
    flagged = materialized.selectExpr("*", f"{key_expr} AS _key").join(
        split_keys.distinct().hint("broadcast"), "_key", "left"
    )
    return flagged.drop("_key"), ChunkedOrdering(
        keys, order_by, chunk="_range", is_split="_split"
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    as_of_column: str,
    chunk_expr: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same key at or before its ``as_of_column`` value.

    Aggregates with ``ahead`` set use the facts at or after it instead. Probes and facts are unioned and
    sorted rather than joined, so the cost scales with the sum of their row counts, not the product.
    """
    directions = {aggregate.ahead for aggregate in aggregates.values()}
    if len(directions) != 1:
        raise ValueError("the aggregates of one lookup must look in the same direction")
    probe_rank = -1 if directions.pop() else 1
    unioned = probes.selectExpr("*", f"{probe_rank} AS _rank").unionByName(
        facts.selectExpr("*", "0 AS _rank"), allowMissingColumns=True
    )
    aggregated = ChunkedOrdering(keys, [as_of_column, "_rank"], chunk_expr).scan(
        unioned, **aggregates
    )
    return aggregated.filter("_rank != 0").selectExpr(*probes.columns, *aggregates)


def _build_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], ahead: bool, inclusive: bool
) -> str:
    # Reverse the sort to look ahead, because Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
    sort_exprs = comma_separated(
        f"{column} DESC" if ahead else column for column in order_by
    )
    partition_clause = (
        f"PARTITION BY {comma_separated(partition_by)} " if partition_by else ""
    )
    frame_end = "CURRENT ROW" if inclusive else "1 PRECEDING"
    return f"{partition_clause}ORDER BY {sort_exprs} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
