"""A ``foreachBatch`` stream runner with batch labels, run time limits and graceful shutdown."""

import time
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

TRIGGER_SECONDS = 30

# Pass as the trigger interval to use `availableNow`: process all available data in batches, then stop.
DRAIN = None

_POLL_SECONDS = 0.01


@dataclass(frozen=True)
class Batch:
    """Identifies one micro-batch of a streaming query."""

    query: StreamingQuery
    number: int

    @property
    def label(self) -> str:
        """The batch's idempotency key, stable across replays and unique across checkpoints."""
        return f"{self.query.id}-{self.number:09d}"


class _StopRequested(Exception):
    """Raised during shutdown to leave a batch unprocessed for the next run."""


class BatchStream:
    """A running stream that passes each micro-batch to ``handler``.

    Batches can be replayed after a failure, so ``handler`` must use ``Batch.label`` as its idempotency key. ``name``
    must be unique among active streams and appears in Spark's progress reports and metrics. ``on_stop`` is called
    after the stream is stopped, to shut down any background work started by ``handler``.

    Attributes:
        query: The underlying Spark query, which exposes status and progress.
        batches: The number of batches completed in this run.
    """

    def __init__(
        self,
        rows: DataFrame,
        checkpoint: str,
        handler: Callable[[DataFrame, Batch], None],
        trigger_seconds: float | None = TRIGGER_SECONDS,
        output_mode: str = "append",
        name: str | None = None,
        on_stop: Callable[[], None] | None = None,
    ):
        self.batches = 0
        self._handle, self._on_stop = handler, on_stop
        self._is_stopping = False
        self._last_offered: int | None = None
        self._error: Exception | None = None
        self._started: Future[StreamingQuery] = Future()
        writer = rows.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        if name:
            writer = writer.queryName(name)
        if trigger_seconds is DRAIN:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
            )
        self.query = writer.foreachBatch(self._run_batch).start()
        self._started.set_result(self.query)

    def wait(self, run_seconds: float = 0) -> int:
        """Block until the stream ends, or stop it after ``run_seconds`` (0 for no limit). Return the batch count."""
        with suppress(StreamingQueryException):
            self.query.awaitTermination(
                max(run_seconds, 0.001) if run_seconds > 0 else None
            )
        return self.stop()

    def stop(self) -> int:
        """Stop gracefully after the in-flight batch and re-raise any failure. Return the batch count.

        ``StreamingQuery.stop`` alone would interrupt the batch mid-write. Pending records are not drained. A run's
        first batch is always processed, so every run makes progress regardless of its time limit.
        """
        self._is_stopping = True
        while self.query.isActive and self._is_busy():
            time.sleep(_POLL_SECONDS)
        error = self._error or self.query.exception()
        self.query.stop()
        if self._on_stop:
            self._on_stop()
        if error and not isinstance(self._error, _StopRequested):
            raise error
        return self.batches

    def _is_busy(self) -> bool:
        """Return whether the query is busy. It is idle between triggers and once its latest batch is checkpointed."""
        status = self.query.status
        if not status["isTriggerActive"]:
            return status["message"].startswith("Initializing")
        if not self.batches:
            return True
        progress = self.query.lastProgress
        return not (
            progress
            and progress.batchId == self._last_offered
            and "addBatch" in progress.durationMs
        )

    def _run_batch(self, rows: DataFrame, batch_id: int) -> None:
        try:
            self._last_offered = batch_id
            if self._is_stopping and self.batches:
                raise _StopRequested(
                    "the stream was told to stop; this batch is left for its next run"
                )
            self._handle(rows, Batch(self._started.result(), batch_id))
        except Exception as error:
            self._error = error
            raise
        self.batches += 1
