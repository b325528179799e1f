"""Exactly-once ingestion from the change log into the change table."""

import time
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from wakeline.functions.times import utc_now
from wakeline.operators.landing import DecodeOptions, land, with_write_time
from wakeline.operators.offsets import next_offsets
from wakeline.schemas import RECORD_KEYS
from wakeline.sources.change_table import ChangeTable, ParquetChangeTable
from wakeline.sources.log import Log, Subscription
from wakeline.sources.tables import materialize_on_driver
from wakeline.streaming.metrics import BatchMetrics
from wakeline.streaming.progress import ProgressStore
from wakeline.streaming.runner import DRAIN, TRIGGER_SECONDS, Batch, BatchStream
from wakeline.streaming.sinks import cached


@dataclass(frozen=True)
class IngestPipeline:
    """Decodes each micro-batch, appends it with a single write timestamp, and then records its progress.

    Rows are never merged or filtered, and late rows go to their original event-day partition. The steps are
    not atomic as a whole, but each is idempotent per batch, so replaying a batch after a crash does not
    duplicate its rows, offset commit or snapshot.

    Attributes:
        progress: Store for offsets, lag and audit snapshots. Disabled if None.
        clock: Source of write and commit timestamps.
        name: Query name shown in Spark's progress reports and metrics.
        metrics: Store for each batch's volume, duration and backlog. Disabled if None.
        batches_ahead: Number of upcoming batches to stage while one is committed, when draining a log with preplanned
            batches into a Parquet table. Ignored if ``metrics`` is set, so that each batch is timed in isolation.
    """

    log: Log
    table: ChangeTable
    checkpoint: str
    progress: ProgressStore | None = None
    subscription: Subscription = field(default_factory=Subscription)
    decoding: DecodeOptions = field(default_factory=DecodeOptions)
    clock: Callable[[], datetime] = utc_now
    name: str | None = None
    metrics: BatchMetrics | None = None
    batches_ahead: int = 6

    def start(self, trigger_seconds: float | None = TRIGGER_SECONDS) -> BatchStream:
        """Create the table if it does not exist, then start or resume the stream."""
        self.table.ensure()
        stream = self.log.stream(self.subscription, self.checkpoint)
        can_stage = isinstance(self.table, ParquetChangeTable) and not self.metrics
        if trigger_seconds is DRAIN and self.batches_ahead and can_stage:
            processor = _BacklogProcessor(self)
            return BatchStream(
                stream,
                self.checkpoint,
                processor.land,
                DRAIN,
                name=self.name,
                on_stop=processor.close,
            )
        return BatchStream(
            stream, self.checkpoint, self._ingest, trigger_seconds, name=self.name
        )

    def _ingest(self, batch_df: DataFrame, batch: Batch) -> None:
        start_time = time.monotonic()
        records = self._records(batch_df)
        with cached(records) if self.log.needs_caching else nullcontext():
            if records.isEmpty():
                return
            self.table.append(
                with_write_time(land(records, self.decoding), self.clock()), batch.label
            )
            self._commit(next_offsets(records), batch)
            if self.metrics:
                self.metrics.record(records, batch, time.monotonic() - start_time)

    def _records(self, batch_df: DataFrame) -> DataFrame:
        return self.log.records_of(batch_df, self.subscription, self.checkpoint).select(
            *RECORD_KEYS, "log_ts", "record_value"
        )

    def _commit(self, offsets: DataFrame, batch: Batch) -> None:
        if self.progress:
            self.progress.record(
                offsets, self.log, self.subscription.topics, batch, self.clock()
            )


class _BacklogProcessor:
    """Drains a log whose batches are known in advance.

    A size-limited batch uses only one or two cores, so upcoming batches are decoded and staged concurrently. Each is
    appended and committed when the stream delivers it. Staged batches that are never delivered stay hidden from readers.
    """

    def __init__(self, ingest: IngestPipeline):
        self._ingest = ingest
        self._writers = ThreadPoolExecutor(ingest.batches_ahead)
        self._drafts: dict[int, Future[tuple[str, DataFrame] | None]] = {}

    def land(self, batch_df: DataFrame, batch: Batch) -> None:
        """Append and commit a batch, using its staged output if available, then start staging upcoming batches."""
        ingest = self._ingest
        staging_future = self._drafts.pop(batch.number, None)
        matches_plan = ingest.log.is_as_planned(batch_df, batch.number)
        if not (staging_future and matches_plan):
            ingest._ingest(batch_df, batch)
        elif staged_batch := staging_future.result():
            staging_dir, offsets = staged_batch
            ingest.table.append_draft(staging_dir, batch.label)
            ingest._commit(offsets, batch)
        if matches_plan:
            self._begin_drafts_after(batch)
        else:
            # Discard staged batches: they predate this write, and write timestamps must increase in publish order.
            self._drafts.clear()

    def close(self) -> None:
        """Wait for in-flight staging writes and cancel pending ones."""
        self._writers.shutdown(cancel_futures=True)

    def _begin_drafts_after(self, batch: Batch) -> None:
        ingest = self._ingest
        for batch_id in range(
            max(self._drafts, default=batch.number) + 1,
            batch.number + ingest.batches_ahead + 1,
        ):
            batch_df = ingest.log.planned_batch(batch_id, ingest.checkpoint)
            if batch_df is None:
                return
            self._drafts[batch_id] = self._writers.submit(
                self._write, batch_df, Batch(batch.query, batch_id), ingest.clock()
            )

    def _write(
        self, batch_df: DataFrame, batch: Batch, written_at: datetime
    ) -> tuple[str, DataFrame] | None:
        """Stage a batch and return its staging directory and next offsets, or None if it is empty."""
        ingest = self._ingest
        records = ingest._records(batch_df)
        offsets = materialize_on_driver(next_offsets(records))
        if offsets.isEmpty():
            return None
        changes = with_write_time(land(records, ingest.decoding), written_at)
        return ingest.table.write_draft(changes, batch.label), offsets
