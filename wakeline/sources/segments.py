"""Parquet directories that Spark's file source streams in a deterministic order with bounded batch sizes.

The file source orders files by modification time and limits batches by file count. Rows are therefore
written in order to files of bounded size, which are assigned increasing modification times. This requires
a file system that supports renames and setting modification times, such as HDFS or a shared mount.
"""

import math
import re
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wakeline.session import get_parallelism
from wakeline.sources.files import Folder
from wakeline.sources.tables import read_paths

# Rows are unevenly distributed across tasks. This ratio leaves enough headroom for most tasks to write one file.
_TARGET_FILL_RATIO = 0.8
_MAX_TASK_WAVES = 8

# Smaller segments do not justify the task overhead; larger ones produce oversized files.
SMALL_SEGMENT_ROWS = 4_000
LARGE_SEGMENT_ROWS = 250_000

# Each modification time update is a round trip to the file system, so updates run concurrently.
_STAMPING_THREADS = 16

_SIZE_MARKER_PREFIX = "segment-rows-"
_PART_FILE_PATTERN = re.compile(r"/part-(\d+)-.*[-.]c(\d+)\.")


def batch_cap(row_count: int, batches: int) -> int:
    """Return the per-batch row limit that splits ``row_count`` rows into the given number of batches."""
    return max(1, math.floor(row_count / (batches * _TARGET_FILL_RATIO)))


def choose_segment_size(spark: SparkSession, max_batch_rows: int) -> int:
    """Return the rows per segment that let a batch of up to ``max_batch_rows`` rows use every core."""
    file_count = max(
        1,
        min(
            max_batch_rows // SMALL_SEGMENT_ROWS, spark.sparkContext.defaultParallelism
        ),
    )
    return min(max_batch_rows // file_count, LARGE_SEGMENT_ROWS)


def min_task_count(row_count: int) -> int:
    """Return the number of tasks needed so that each sorts no more than about one large segment."""
    return max(1, round(row_count / (LARGE_SEGMENT_ROWS * _TARGET_FILL_RATIO)))


class SegmentFolder:
    """A single-writer, append-only sequence of Parquet files with at most ``segment_rows`` rows each.

    The first append persists this limit, which then applies to all writers and readers.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, segment_rows: int):
        if segment_rows < 1:
            raise ValueError("a segment must hold at least one row")
        self.spark = spark
        self.schema = schema
        self._new_segment_rows = segment_rows
        self.folder = Folder(spark, path)

    @property
    def segment_rows(self) -> int:
        """The maximum number of rows per file."""
        size_markers = self.folder.glob(f"{_SIZE_MARKER_PREFIX}*")
        return (
            int(size_markers[0].removeprefix(_SIZE_MARKER_PREFIX))
            if size_markers
            else self._new_segment_rows
        )

    def appends(self, label_pattern: str = "*") -> list[str]:
        """Return the names of committed appends whose label matches a glob pattern, oldest first."""
        return self.folder.glob(f"append-{'[0-9]' * 9}-{label_pattern}")

    def append(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        row_count: int,
        label: str = "rows",
    ) -> None:
        """Append a DataFrame of ``row_count`` rows, sorted by ``order_by``."""
        with self.appending(label) as staging_dir:
            self.write(
                staging_dir,
                df.repartitionByRange(
                    self.tasks_for(row_count), *order_by
                ).sortWithinPartitions(*order_by),
            )

    @contextmanager
    def appending(self, label: str) -> Iterator[str]:
        """Yield a staging directory name, then publish its contents atomically, ordered after earlier appends."""
        self.folder.create(f"{_SIZE_MARKER_PREFIX}{self.segment_rows}")
        prior_appends = self.appends()
        append_number = int(prior_appends[-1].split("-")[1]) + 1 if prior_appends else 0
        with self.folder.publishing(
            f"append-{append_number:09d}-{label}"
        ) as staging_dir:
            yield staging_dir
            base_mtime = max(
                int(time.time() * 1000),
                self.folder.modified_millis(prior_appends[-1]) if prior_appends else 0,
            )
            files = self.folder.glob(f"{staging_dir}/segments/part-*")
            self._stamp(
                [*sorted(files, key=_part_file_sort_key), staging_dir], after=base_mtime
            )

    def tasks_for(self, row_count: int) -> int:
        """Return the number of write tasks: one per segment, or fewer if there are many small segments."""
        segment_count = round(row_count / (self.segment_rows * _TARGET_FILL_RATIO))
        usable_cores = min(
            row_count // SMALL_SEGMENT_ROWS, self.spark.sparkContext.defaultParallelism
        )
        max_tasks = max(
            _MAX_TASK_WAVES * get_parallelism(self.spark), min_task_count(row_count)
        )
        return max(1, usable_cores, min(segment_count, max_tasks))

    def write(self, staging_dir: str, df: DataFrame) -> None:
        """Write segments to a staging directory. They will be streamed in the DataFrame's partition order."""
        df.write.option("maxRecordsPerFile", self.segment_rows).parquet(
            self.folder / f"{staging_dir}/segments"
        )

    def read(self, label_pattern: str = "*") -> DataFrame:
        """Read all appends, or only those whose label matches a glob pattern."""
        return read_paths(
            self.spark,
            self.schema,
            [self.folder / f"{name}/segments" for name in self.appends(label_pattern)],
        )

    def stream(self, max_rows: int) -> DataFrame:
        """Stream existing and new rows in order, with at most ``max_rows`` per micro-batch."""
        if max_rows < self.segment_rows:
            raise ValueError(
                f"a batch of {max_rows} rows cannot hold a segment of {self.segment_rows}"
            )
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_rows // self.segment_rows
        )
        return reader.parquet(self.folder / "append-*/segments")

    def _stamp(self, names: Sequence[str], after: int) -> None:
        """Set increasing modification times. Object stores silently ignore this, which would break stream order."""
        mtimes = range(after + 1, after + 1 + len(names))
        with ThreadPoolExecutor(_STAMPING_THREADS) as pool:
            list(pool.map(self.folder.set_modified_millis, names, mtimes))
        if any(
            self.folder.modified_millis(names[index]) != mtimes[index]
            for index in (0, -1)
        ):
            raise OSError(
                f"{self.folder.path} cannot keep rows in order: its file times cannot be set exactly"
            )


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task number and file counter from a Spark part file name."""
    return tuple(map(int, _PART_FILE_PATTERN.search(name).groups()))
