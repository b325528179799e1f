"""Per-group row selection and aggregation that avoid shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated, named_columns


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group in the given sort order.

    Spark also applies this rank limit before the shuffle, so each task emits one row per group.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {comma_separated(keys)} ORDER BY {comma_separated(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def join_totals(
    df: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one row per key, usually an aggregate, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed join key only if both inputs come directly from a
    shuffle, which an aggregate on the join key does not. Joining on a struct of the keys forces that
    shuffle after the aggregate.

    Args:
        tasks: Repartition both sides to exactly this many partitions, which AQE neither coalesces nor splits.
    """
    join_key = f"struct({comma_separated(keys)}) AS _group"
    left, right = df.selectExpr("*", join_key), totals.selectExpr(
        join_key, f"* EXCEPT ({comma_separated(keys)})"
    )
    if tasks:
        # If the key types differed, even in nullability, the join would cast one side and shuffle it again.
        (common_field,) = left.select("_group").union(right.select("_group")).schema
        left, right = (
            side.withColumn(
                "_group", side["_group"].cast(common_field.dataType)
            ).repartition(tasks, "_group")
            for side in (left, right)
        )
    return left.join(right, "_group", how).drop("_group")


def with_group_totals(df: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to aggregating over an unordered window."""
    return join_totals(df, df.groupBy(*keys).agg(*named_columns(**measures)), keys)
