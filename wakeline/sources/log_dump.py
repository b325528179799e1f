"""A streaming source that reads a Parquet table of log records in place."""

from collections.abc import Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.plans.scratch import materialize
from wakeline.schemas import LOG_RECORD, PARTITION, to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.log import Log, Subscription
from wakeline.sources.subscriptions import (
    resolve_start_offsets,
    filter_subscribed_topics,
    subscribe,
)
from wakeline.sources.tables import read_paths

# A split: the row range of one file assigned to batch `number`, with its offset and timestamp bounds.
_SPLIT_SCHEMA = (
    "file string, first_row bigint, last_row bigint, number bigint, "
    "min_offset bigint, max_offset bigint, min_micros bigint, max_micros bigint"
)


class LogDump(Log):
    """A static, read-only log. Records are not copied or sorted, so they arrive in file and row order.

    Spark's file source can only limit a batch by whole files, so the stream carries splits instead of records:
    one small manifest per batch, stored with the checkpoint, lists that batch's row ranges. The batch size limit
    therefore holds for files of any size, and is fixed when the checkpoint is created. Each batch skips the parts
    of a file outside its offset and timestamp bounds; only a completely unsorted file needs a full scan per batch.
    """

    is_ordered = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Return a stream of splits (row ranges), which ``records_of`` resolves to records."""
        checkpoint_dir = Folder(self.spark, checkpoint)
        resolve_start_offsets(
            self.spark, self, subscription.starting_offsets, checkpoint_dir
        )
        if not checkpoint_dir.exists("batches"):
            with checkpoint_dir.publishing("batches") as staging_dir:
                self._pieces(subscription).write.partitionBy("batch").parquet(
                    checkpoint_dir / staging_dir
                )
        reader = self.spark.readStream.schema(_SPLIT_SCHEMA)
        return reader.options(maxFilesPerTrigger=1, recursiveFileLookup=True).parquet(
            checkpoint_dir / "batches"
        )

    def records_of(
        self, batch: DataFrame, subscription: Subscription, checkpoint: str
    ) -> DataFrame:
        """Read the subscribed records in a batch's splits. Only the first and last files can be partially included."""
        splits = sorted(batch.collect())
        records = read_paths(
            self.spark, to_ddl(LOG_RECORD), [unquote(split.file) for split in splits]
        )
        for file_path, first_row, last_row, *_ in {*splits[:1], *splits[-1:]}:
            metadata = records.metadataColumn("_metadata")
            records = records.filter(
                (metadata.file_path != file_path)
                | metadata.row_index.between(first_row, last_row)
            )
        return subscribe(
            _add_pushdown_filters(records, splits), self, subscription, checkpoint
        )

    def planned_batch(self, batch_id: int, checkpoint: str) -> DataFrame | None:
        """Return the splits planned for ``batch_id``, or None if it is past the last batch."""
        checkpoint_dir = Folder(self.spark, checkpoint)
        batch_dir = f"batches/batch={batch_id}"
        return (
            read_paths(self.spark, _SPLIT_SCHEMA, [checkpoint_dir / batch_dir])
            if checkpoint_dir.exists(batch_dir)
            else None
        )

    def is_as_planned(self, batch: DataFrame, batch_id: int) -> bool:
        """Return whether the batch matches the one planned for ``batch_id``.

        False only if file modification times are too coarse to preserve batch order.
        """
        return {split.number for split in batch.collect()} == {batch_id}

    def end_offsets(self, topics: Sequence[str] = ()) -> DataFrame:
        """Return the exclusive end offset of every partition, computed once and cached."""
        return self._ends

    def _pieces(self, subscription: Subscription) -> DataFrame:
        batch_size = subscription.max_records_per_batch
        records = filter_subscribed_topics(self._records, subscription).selectExpr(
            "_metadata.file_path AS file",
            "_metadata.row_index",
            "log_offset",
            "unix_micros(log_ts) AS micros",
        )
        row_ranges = records.groupBy("file").agg(
            *named_columns(low="min(row_index)", high="max(row_index)")
        )
        # Row `n` of a file is row `n + shift` of the stream. The unpartitioned window holds only one row per file.
        file_shifts = row_ranges.selectExpr(
            "*", "sum(high - low + 1) OVER (ORDER BY file) - high - 1 AS shift"
        )
        split_stats = (
            records.join(file_shifts.hint("broadcast"), "file")
            .groupBy(
                "file", *named_columns(batch=f"(row_index + shift) div {batch_size}")
            )
            .agg(
                *named_columns(
                    min_offset="min(log_offset)", max_offset="max(log_offset)"
                ),
                *named_columns(min_micros="min(micros)", max_micros="max(micros)"),
            )
        )
        return (
            file_shifts.selectExpr(
                "*",
                f"explode(sequence((low + shift) div {batch_size}, (high + shift) div {batch_size})) AS batch",
            )
            .selectExpr(
                "file",
                f"batch * {batch_size} - shift AS first_row",
                f"first_row + {batch_size - 1} AS last_row",
                "batch",
            )
            .join(split_stats, ["file", "batch"], "left")
            .selectExpr("*", "batch AS number")
            # Write these few rows from a single task so that file modification times follow batch order.
            .repartition(1)
        )

    @cached_property
    def _records(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(LOG_RECORD)).parquet(self.path)

    @cached_property
    def _ends(self) -> DataFrame:
        return materialize(
            self._records.groupBy(*PARTITION).agg(
                *named_columns(end_offset="max(log_offset) + 1")
            ),
            "log-ends",
        )


def _add_pushdown_filters(records: DataFrame, splits: Sequence[Row]) -> DataFrame:
    """Add range filters that keep every row in the splits. Unlike row index filters, these push down to Parquet."""
    for column, stat_suffix, conversion_fn in (
        ("log_offset", "offset", "bigint"),
        ("log_ts", "micros", "timestamp_micros"),
    ):
        if bounds := {
            split[f"{stat}_{stat_suffix}"]
            for split in splits
            for stat in ("min", "max")
        } - {None}:
            range_predicate = f"{column} >= {conversion_fn}({min(bounds)}) AND {column} <= {conversion_fn}({max(bounds)})"
            records = records.filter(f"{column} IS NULL OR {range_predicate}")
    return records
