"""Per-run storage for a job's logs, checkpoints and tables, with helpers for reading tables as streams."""

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.scratch import scratch_path
from wakeline.schemas import LOG_RECORD, TABLES, to_ddl
from wakeline.sources.change_table import ParquetChangeTable
from wakeline.sources.file_log import FileLog
from wakeline.sources.log import Log, Subscription
from wakeline.sources.log_dump import LogDump
from wakeline.sources.segments import SegmentFolder, batch_cap, choose_segment_size
from wakeline.sources.tables import read_table, stream_files, table_path
from wakeline.streaming.runner import DRAIN, TRIGGER_SECONDS, BatchStream
from wakeline.streaming.sinks import BatchTransform

# A failed batch is retried in full, so limit each replay batch to a few minutes of cluster time.
REPLAY_RECORDS = 100_000_000
_BATCH_FILES_PER_CORE = 8

logger = logging.getLogger(__name__)


class Workspace:
    """A new working directory with its own catalog namespace. Uses shared scratch space unless ``path`` is given."""

    def __init__(self, spark: SparkSession, purpose: str, path: str | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, purpose)
        self.namespace = f"wakeline_{uuid.uuid4().hex}"
        self.checkpoint = self / "checkpoint"
        self._cores = spark.sparkContext.defaultParallelism
        logger.info("writing to %s", self.path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table_address(self, name: str) -> tuple[str, str]:
        """Return a table's qualified catalog name and storage location."""
        return f"{self.namespace}.{name}", self / f"warehouse/{name}"

    def change_table(self, name: str = "changes") -> ParquetChangeTable:
        """Create an empty change table."""
        table = ParquetChangeTable(self.spark, *self.table_address(name))
        table.ensure()
        return table

    def new_log(
        self, max_batch_size: int, new_topic_partitions: int = 1, name: str = "log"
    ) -> tuple[FileLog, Subscription]:
        """Create an empty log and a subscription limited to ``max_batch_size`` records per micro-batch."""
        log = FileLog(
            self.spark,
            self / name,
            choose_segment_size(self.spark, max_batch_size),
            new_topic_partitions,
        )
        return log, Subscription(max_records_per_batch=max_batch_size)

    def unordered_log(
        self, data_dir: str, max_batch_size: int
    ) -> tuple[Log, Subscription]:
        """Open the log in ``data_dir`` in place, with a subscription limited to ``max_batch_size`` records per batch."""
        return LogDump(self.spark, table_path(data_dir, "log_records")), Subscription(
            max_records_per_batch=max_batch_size
        )

    def ordered_log(
        self, data_dir: str, max_batch_size: int, columns: Iterable[str] = LOG_RECORD
    ) -> tuple[Log, Subscription]:
        """Return a sorted copy of the log's ``columns`` and a subscription, for jobs that require offset order."""
        log, subscription = self.new_log(max_batch_size)
        log.restore(
            read_table(self.spark, data_dir, "log_records").selectExpr(*columns)
        )
        return log, subscription

    def ordered_stream(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Stream a sorted copy of ``df`` in at least two micro-batches."""
        row_count = df.count()
        max_batch_size = min(batch_cap(row_count, batches=2), REPLAY_RECORDS)
        segments = SegmentFolder(
            self.spark,
            self / "sorted",
            to_ddl(dict(df.dtypes)),
            choose_segment_size(self.spark, max_batch_size),
        )
        segments.append(df, order_by, row_count)
        return segments.stream(max_batch_size)

    def replayed_log(
        self, data_dir: str, max_batch_size: int
    ) -> tuple[DataFrame, BatchTransform]:
        """Replay the log in ``data_dir`` in place, in at least two micro-batches.

        Returns the stream and a function that reads a batch's records.
        """
        log, subscription = self.unordered_log(
            data_dir, restartable_cap(self.spark, data_dir, max_batch_size)
        )
        read_batch_records = partial(
            log.records_of, subscription=subscription, checkpoint=self.checkpoint
        )
        return log.stream(subscription, self.checkpoint), read_batch_records

    def file_stream(self, data_dir: str, name: str) -> DataFrame:
        """Read a table in place as a stream of whole files, which can feed a stateful aggregation."""
        return self._stream_files(table_path(data_dir, name), to_ddl(TABLES[name]))

    def divided_stream(
        self, data_dir: str, name: str, columns: Iterable[str] = ("*",)
    ) -> DataFrame:
        """Stream a table's ``columns`` in at least two micro-batches, copying a single-file table to multiple files."""
        df = read_table(self.spark, data_dir, name).selectExpr(*columns)
        if len(df.inputFiles()) != 1:
            return self.file_stream(data_dir, name).selectExpr(*columns)
        rows_per_file = choose_segment_size(
            self.spark, batch_cap(df.count(), batches=2)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(self / name)
        return self._stream_files(self / name, to_ddl(dict(df.dtypes)))

    def _stream_files(self, path: str, schema: str) -> DataFrame:
        half_file_count = math.ceil(
            len(self.spark.read.schema(schema).parquet(path).inputFiles()) / 2
        )
        return stream_files(
            self.spark,
            path,
            schema,
            max(1, min(half_file_count, _BATCH_FILES_PER_CORE * self._cores)),
        )


def restartable_cap(spark: SparkSession, data_dir: str, max_batch_size: int) -> int:
    """Return ``max_batch_size``, reduced if needed so the log spans the two batches a mid-stream restart requires."""
    return min(
        max_batch_size,
        batch_cap(read_table(spark, data_dir, "log_records").count(), batches=2),
    )


def run_with_restart(start_stream: Callable[[float | None], BatchStream]) -> None:
    """Run a stream's first batch, stop, and drain the rest in a second run that resumes from the checkpoint."""
    start_stream(TRIGGER_SECONDS).stop()
    start_stream(DRAIN).wait()
