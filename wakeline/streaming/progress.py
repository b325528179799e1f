"""Stream progress monitoring: committed offsets, lag reports and audit snapshots.

None of this is used for recovery; the stream restarts from its checkpoint alone.
"""

import logging
import threading
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import at_least_zero, comma_separated, named_columns, quoted
from wakeline.functions.times import epoch_micros, timestamp_literal, utc_now
from wakeline.operators.audit import build_snapshots
from wakeline.operators.offsets import next_offsets
from wakeline.schemas import OFFSET_COMMIT, PARTITION, to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.log import Log, Subscription
from wakeline.sources.snapshots import append_snapshots, read_snapshots
from wakeline.sources.tables import append_once, materialize_on_driver
from wakeline.streaming.runner import TRIGGER_SECONDS, Batch, BatchStream

DEFAULT_GROUP = "lake-ingest"

_COMMIT_SCHEMA = to_ddl({**OFFSET_COMMIT, "records": "bigint", "run_id": "string"})

# A commit's sequence number packs its stream, batch and partition numbers into bit fields.
_BATCH_BITS, _PARTITION_BITS = 28, 20
_STREAM_NUMBERING_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


class ProgressStore:
    """Stores a consumer group's ``commits`` and ``snapshots`` in a directory that multiple groups may share."""

    def __init__(
        self, spark: SparkSession, path: str, consumer_group: str = DEFAULT_GROUP
    ):
        self.spark = spark
        self.path = path
        self.consumer_group = consumer_group
        self._commits = Folder(spark, f"{path}/commits")
        self._snapshots = Folder(spark, f"{path}/snapshots")
        self._commits.create()
        self._snapshots.create()
        self._marks: dict[str, tuple[str, DataFrame]] = {}

    def record(
        self,
        offsets: DataFrame,
        log: Log,
        topics: Sequence[str],
        batch: Batch,
        commit_ts: datetime,
    ) -> None:
        """Commit a batch's ``next_offsets``, write a snapshot of the offsets and consumer lag, and log a summary.

        Commits are ordered by stream, batch and partition, never by wall-clock time. For an unordered log, the
        committed offsets are high-water marks. Replays are idempotent: only missing output is written.
        """
        if not log.is_ordered:
            offsets = self._high_water_marks(offsets, batch).filter("records > 0")
        base_seq = (
            self._stream_number(batch.query.id) << _BATCH_BITS | batch.number
        ) << _PARTITION_BITS
        commits_df = offsets.selectExpr(
            "*",
            f"{base_seq}L + row_number() OVER (ORDER BY {comma_separated(PARTITION)}) AS commit_seq",
            f"{quoted(self.consumer_group)} AS consumer_group",
            f"{timestamp_literal(commit_ts)} AS committed_at",
            f"{quoted(batch.query.runId)} AS run_id",
        )
        append_once(commits_df, self._commits, batch.label)

        stored_df = self.spark.read.schema(_COMMIT_SCHEMA).parquet(
            self._commits / f"load_id={batch.label}"
        )
        with_end_offsets_df = stored_df.join(
            log.end_offsets(topics), list(PARTITION), "left"
        )
        file_name = f"{epoch_micros(commit_ts) // 1000}-{uuid.uuid4().hex}.json"
        snapshot_df = build_snapshots(with_end_offsets_df).selectExpr(
            f"'{file_name}' AS file_name", "*"
        )
        append_snapshots(snapshot_df, self._snapshots.path, batch.label)

        if logger.isEnabledFor(logging.INFO):
            lag = at_least_zero("end_offset - next_offset")
            totals_df = with_end_offsets_df.selectExpr(
                "sum(records)", "count(*)", f"coalesce(string(sum({lag})), 'unknown')"
            )
            message = "%s committed batch %d: %d rows in %d partitions, lag %s"
            logger.info(message, self.consumer_group, batch.number, *totals_df.first())

    def commits(self) -> DataFrame:
        """Return all commits, each with its ``records`` count and the ``run_id`` that wrote it."""
        return (
            self.spark.read.schema(_COMMIT_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._commits.path)
        )

    def batches(self) -> DataFrame:
        """Return the record and partition counts for each committed batch."""
        commits_by_batch = self.commits().groupBy(
            "consumer_group", "run_id", "committed_at"
        )
        return commits_by_batch.agg(
            *named_columns(records="sum(records)", partitions="count(*)")
        )

    def snapshots(self) -> DataFrame:
        """Return all audit snapshots."""
        return read_snapshots(self.spark, self._snapshots.path)

    def _high_water_marks(self, offsets: DataFrame, batch: Batch) -> DataFrame:
        """Return the stream's highest offset per partition. Only a run's first batch reads the stored commits."""
        run_id, previous_df = self._marks.get(batch.query.id, (None, None))
        if batch.number:
            if run_id != batch.query.runId:
                previous_df = self.commits().filter(
                    f"contains(_metadata.file_path, '{batch.query.id}')"
                )
            offsets = offsets.union(
                previous_df.selectExpr(*PARTITION, "next_offset", "0")
            )
        agg_exprs = named_columns(
            next_offset="max(next_offset)", records="sum(records)"
        )
        max_offsets_df = materialize_on_driver(
            offsets.coalesce(1).groupBy(*PARTITION).agg(*agg_exprs)
        )
        self._marks[batch.query.id] = batch.query.runId, max_offsets_df
        return max_offsets_df.coalesce(1)

    def _stream_number(self, stream_id: str) -> int:
        """Get or assign the stream's zero-based index, so a new checkpoint's commits sort after an old one's."""
        streams_dir = Folder(self.spark, f"{self.path}/streams")
        with _STREAM_NUMBERING_LOCK:
            if not streams_dir.glob(f"*_{stream_id}"):
                streams_dir.create(f"{len(streams_dir.glob('*'))}_{stream_id}")
        return int(streams_dir.glob(f"*_{stream_id}")[0].partition("_")[0])


def start_tracking(
    log: Log,
    subscription: Subscription,
    progress: ProgressStore,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> BatchStream:
    """Consume a log and record the progress of each non-empty batch, without landing any records."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        records_df = log.records_of(batch_df, subscription, checkpoint)
        if not records_df.isEmpty():
            progress.record(
                next_offsets(records_df), log, subscription.topics, batch, utc_now()
            )

    return BatchStream(
        log.stream(subscription, checkpoint), checkpoint, process_batch, trigger_seconds
    )
