"""Utilities for micro-batch handlers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wakeline.sources.merged_table import MergedTable
from wakeline.streaming.runner import Batch

BatchTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows with a no-op write. A stateful query commits its state only if the batch is fully consumed."""
    rows.write.format("noop").mode("append").save()


def make_merge_handler(
    table: MergedTable, transform: BatchTransform = unchanged
) -> Callable[[DataFrame, Batch], None]:
    """Return a handler that applies ``transform`` to each batch and merges the result into ``table`` exactly once."""

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        if table.has(batch.label):
            force_evaluation(rows)
        else:
            table.merge(transform(rows), batch.label)

    return process_batch
