"""Batch sequences of similar length, using bucket boundaries that minimize padding."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.sql import named_columns
from wakeline.llm.corpus import with_shuffled_rank
from wakeline.plans.scratch import materialize

_BUCKET_COLUMNS = ("n_tokens", "bucket", "padded_length", "capacity", "first_batch")


def plan_batches(
    docs: DataFrame,
    num_buckets: int = 16,
    max_length: int = 4_096,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign documents, given as ``doc_id`` and ``n_tokens``, to padded batches of at most ``token_budget`` tokens.

    Documents longer than ``max_length`` are split into several sequences, so no tokens are lost. Each sequence is
    padded to its bucket's upper boundary. Within a bucket, sequences fill batches in a deterministic shuffled order,
    and only the last batch may be partial. Only the length histogram (at most ``max_length`` rows) is collected to the
    driver.

    A document with a null or non-positive length gets one row with 0 tokens and no bucket or batch. Rows with a null
    or duplicate ``doc_id`` are batched like any other. Other columns are ignored.

    Returns:
        One row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``, ``batch_id``
        (consecutive from 0) and ``batch_row`` (index within the batch).
    """
    if num_buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and the token budget must hold a sequence of the greatest length"
        )
    lengths = materialize(
        docs.selectExpr("doc_id", "greatest(bigint(n_tokens), 0) AS total"), "lengths"
    )
    sequences = lengths.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length})) AS token_start",
    ).selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )

    histogram = dict(
        sequences.filter("n_tokens > 0").groupBy("n_tokens").count().collect()
    )
    bucket_lookup = _buckets_by_length(
        histogram, optimal_boundaries(histogram, num_buckets), token_budget
    )
    bucketed = sequences.join(
        docs.sparkSession.createDataFrame(bucket_lookup).hint("broadcast"),
        "n_tokens",
        "left",
    )
    return with_shuffled_rank(
        bucketed, "bucket", sequences.columns, "place"
    ).selectExpr(
        *sequences.columns,
        "int(bucket) AS bucket",
        "padded_length",
        "first_batch + place DIV capacity AS batch_id",
        "int(place % capacity) AS batch_row",
    )


def build_padded_batches(plan: DataFrame, encoded: DataFrame, pad_id: int) -> DataFrame:
    """Build the planned batches from the ``token_ids`` in ``encoded``, which must have one row per ``doc_id``.

    Returns:
        One row per batch: ``batch_id``, ``input_ids`` (equal-length rows within the token budget) and ``lengths``
        (each row's unpadded length). Sequences with a null ``doc_id`` cannot be joined and are dropped.
    """
    sequences = plan.filter("batch_id IS NOT NULL").join(
        encoded.select("doc_id", "token_ids"), "doc_id"
    )
    ids_expr = "slice(token_ids, int(token_start) + 1, int(n_tokens))"
    padding_expr = f"array_repeat({int(pad_id)}, int(padded_length - n_tokens))"
    padded = sequences.selectExpr(
        "batch_id",
        f"struct(batch_row, n_tokens, concat({ids_expr}, {padding_expr}) AS ids) AS row",
    )
    batches = padded.groupBy("batch_id").agg(
        *named_columns(rows="sort_array(collect_list(row))")
    )
    return batches.selectExpr(
        "batch_id", "rows.ids AS input_ids", "rows.n_tokens AS lengths"
    )


def optimal_boundaries(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return up to ``num_buckets`` upper boundaries that minimize padding for the given length histogram.

    Uses dynamic programming. With one more bucket, the cost (padded size) of the ``j`` shortest lengths is the minimum
    over ``i < j`` of ``cost[i] + length[j] * (count[j] - count[i])``, where ``count`` is cumulative. Each candidate is
    linear in ``length[j]``, so maintaining their lower envelope (the convex hull trick) makes each step linear in the
    number of lengths.
    """
    lengths = sorted(histogram)
    if len(lengths) <= num_buckets:
        return lengths
    prefix_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [0, *(length * count for length, count in zip(lengths, prefix_counts[1:]))]
    splits_by_step = []
    for _ in range(num_buckets - 1):
        costs, splits = _add_bucket(lengths, prefix_counts, costs)
        splits_by_step.append(splits)
    bucket_ends = accumulate(
        reversed(splits_by_step), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in bucket_ends if end)


def _add_bucket(
    lengths: list[int], prefix_counts: list[int], costs: list[int]
) -> tuple[list[int], list[int]]:
    """Return the padded size of each prefix of ``lengths`` with one more bucket, and its last bucket's start index."""

    def is_dominated(a: int, b: int, c: int) -> bool:
        return (costs[c] - costs[b]) * (prefix_counts[b] - prefix_counts[a]) <= (
            costs[b] - costs[a]
        ) * (prefix_counts[c] - prefix_counts[b])

    def compute_cost(split: int, end: int) -> int:
        return costs[split] + lengths[end - 1] * (
            prefix_counts[end] - prefix_counts[split]
        )

    envelope, new_costs, splits = deque([0]), [0], [0]
    for end in range(1, len(lengths) + 1):
        while len(envelope) > 1 and compute_cost(envelope[1], end) <= compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        splits.append(envelope[0])
        new_costs.append(compute_cost(envelope[0], end))
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return new_costs, splits


def _buckets_by_length(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> pa.Table:
    """Build a lookup table from each observed length to its bucket, padded length, batch size and first batch ID."""
    rows, first_batch = [], 0
    for bucket, (lower, upper) in enumerate(zip([0, *boundaries], boundaries)):
        lengths = [length for length in histogram if lower < length <= upper]
        batch_size = token_budget // upper
        rows += [
            dict(zip(_BUCKET_COLUMNS, (length, bucket, upper, batch_size, first_batch)))
            for length in lengths
        ]
        first_batch += (
            sum(histogram[length] for length in lengths) + batch_size - 1
        ) // batch_size
    return pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(_BUCKET_COLUMNS, pa.int64()))
    )
