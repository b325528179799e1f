"""Common interfaces for Kafka-backed and file-based partitioned logs."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

BATCH_RECORDS = 50_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Subscription:
    """The topics, starting offsets and rate limit for a stream.

    Attributes:
        topics: Exact topic names; all topics if empty.
        starting_offsets: ``earliest``, ``latest`` or a ``{topic: {partition: offset}}`` JSON string.
            Only applies to a new checkpoint.
        max_records_per_batch: Limit across all partitions; excess records are deferred to later batches.
    """

    topics: Sequence[str] = ()
    starting_offsets: str = "earliest"
    max_records_per_batch: int = BATCH_RECORDS

    def __post_init__(self):
        if self.max_records_per_batch < 1:
            raise ValueError("a batch must be allowed one record at least")


@dataclass(frozen=True)
class OutgoingRecords:
    """Records to publish, with value encoding deferred until write time.

    Attributes:
        rows: One row per record, with ``topic``, ``record_key``, ``log_ts`` and any columns ``encode``
            reads. Only these narrow rows are shuffled.
        order: Expressions that define the send order and uniquely identify a row.
        chunk: Expression that is non-decreasing in that order, with a bounded number of rows per value.
        encode: Row-wise transformation that adds ``record_value`` and ``headers``.
    """

    rows: DataFrame
    order: Sequence[str]
    chunk: str
    encode: Callable[[DataFrame], DataFrame]


class Log(Protocol):
    """A log of keyed binary records with the ``schemas.LOG_RECORD`` schema.

    Attributes:
        needs_caching: Whether a reused batch should be cached to avoid fetching it again.
        is_ordered: Whether each partition is delivered in offset order.
    """

    needs_caching: bool = False
    is_ordered: bool = True

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Return a stream that respects the subscription's batch size limit, or raise if it cannot be enforced."""

    def records_of(
        self, batch: DataFrame, subscription: Subscription, checkpoint: str
    ) -> DataFrame:
        """Resolve a micro-batch from ``stream`` to log records. For most logs, this is the batch itself."""
        return batch

    def planned_batch(self, batch_id: int, checkpoint: str) -> DataFrame | None:
        """Return the micro-batch planned for ``batch_id``, or None if it is not known in advance."""
        return None

    def is_as_planned(self, batch: DataFrame, batch_id: int) -> bool:
        """Return whether a delivered micro-batch matches the one planned for ``batch_id``."""
        return False

    def end_offsets(self, topics: Sequence[str] = ()) -> DataFrame:
        """Return ``topic``, ``log_partition`` and ``end_offset`` for at least the given topics (default: all)."""


class WritableLog(Log, Protocol):
    """A log that supports appending records."""

    def publish(self, outgoing: OutgoingRecords, label: str) -> int:
        """Append records under a label that uniquely identifies this write, and return the record count."""


@dataclass(frozen=True)
class DeliveryReport:
    """Metrics for a publish operation.

    Attributes:
        sent: Number of records submitted to the log.
        failed: Number of unacknowledged records. Spark retries failed tasks, so a nonzero value indicates an error.
    """

    sent: int
    failed: int
    seconds: float

    @property
    def throughput(self) -> float:
        """Records sent per second; 0 if no time has elapsed."""
        return self.sent / self.seconds if self.seconds else 0.0

    def __str__(self) -> str:
        return f"{self.sent} sent, {self.failed} failed in {self.seconds:.2f} s ({self.throughput:.2f} per second)"


def publish_with_report(
    log: WritableLog, outgoing: OutgoingRecords, label: str, planned: int
) -> DeliveryReport:
    """Publish records, then log and return a delivery report. ``planned`` is the expected record count."""
    start_time = time.monotonic()
    acked_count = log.publish(outgoing, label)
    report = DeliveryReport(
        planned, planned - acked_count, time.monotonic() - start_time
    )
    logger.info("published %s: %s", label, report)
    return report
