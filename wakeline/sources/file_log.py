"""A partitioned log stored as Parquet segments, for replays, backfills and load tests without a broker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import integer_chunk_expr
from wakeline.plans.scratch import materialize, scratch_scope
from wakeline.schemas import LOG_RECORD, PARTITION, RECORD_KEYS, to_ddl
from wakeline.session import get_parallelism
from wakeline.sources.log import OutgoingRecords, Subscription, WritableLog
from wakeline.sources.segments import SegmentFolder, min_task_count
from wakeline.sources.subscriptions import subscribe
from wakeline.sources.tables import read_paths, write_table

# Eight segments of this size fill one default-sized batch.
DEFAULT_SEGMENT_RECORDS = 6_250

# Each append stores every partition's end offset and added record count, so looking up end offsets
# reads one small metadata file instead of scanning records.
_EXTENTS_SCHEMA = "topic string, log_partition int, end_offset bigint, start_offset bigint, records bigint"

_CHUNK_KEYS = (*PARTITION, "_chunk")

# Maximum number of chunks whose counts are broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_CHUNKS = 100_000

_TIMESTAMP_TYPE_CREATE_TIME = 0

# Marker for a log containing an append whose segments are not in offset order.
_UNORDERED = "unordered"


class FileLog(WritableLog):
    """A file-based log that supports a single writer and any number of concurrent readers.

    Args:
        segment_records: Maximum records per segment file for a new log. An existing log keeps its own setting.
        new_topic_partitions: Number of partitions for a topic created on first publish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        segment_records: int = DEFAULT_SEGMENT_RECORDS,
        new_topic_partitions: int = 1,
    ):
        self.spark = spark
        self.new_topic_partitions = new_topic_partitions
        self._segments = SegmentFolder(spark, path, to_ddl(LOG_RECORD), segment_records)

    @property
    def is_ordered(self) -> bool:
        """Whether records are in offset order. False after any unsorted restore."""
        return not self._segments.folder.exists(_UNORDERED)

    def has(self, label: str) -> bool:
        """Return whether an append with this label has been committed."""
        return bool(self._segments.appends(label))

    def restore(
        self, records: DataFrame, label: str = "restored", sort: bool = True
    ) -> None:
        """Append records with preassigned partitions and offsets, which must follow the log's existing records.

        With ``sort=False``, records are copied as is, without a shuffle, and streams have no ordering guarantee.
        """
        chunked = records.selectExpr(
            "*", f"{integer_chunk_expr('log_offset')} AS _chunk"
        )
        chunks = _count_chunks(
            chunked, _first="min(log_offset)", _end="max(log_offset) + 1"
        )
        with scratch_scope(), self._segments.appending(label) as staging_dir:
            if not sort:
                self._segments.folder.create(_UNORDERED)
                self._store_extents(staging_dir, self._extents_with(chunks))
                self._segments.write(staging_dir, records)
                return
            chunks = _with_chunk_offsets(chunks)
            record_count = _count_added_records(
                self._store_extents(staging_dir, self._extents_with(chunks))
            )
            repartitioned = self._deal(
                chunked, chunks, "(log_offset - _first) / (_end - _first)", record_count
            )
            self._segments.write(
                staging_dir,
                repartitioned.sortWithinPartitions(*RECORD_KEYS).selectExpr(
                    *records.columns
                ),
            )

    def publish(self, outgoing: OutgoingRecords, label: str) -> int:
        """Append records to their topic partitions and return the record count.

        Records are hash-partitioned by key, with null keys spread across partitions. Publishing is
        idempotent per ``label``, so retries do not create duplicates.

        Per-chunk counts determine both the new end offsets and each chunk's first offset. Rows are then shuffled
        once, keeping chunks intact, and the write tasks assign offsets and encode them.
        """
        if self.has(label):
            return _count_added_records(self._last_extents(label))
        chunked = self._assign_partitions(outgoing).selectExpr(
            "*", f"{outgoing.chunk} AS _chunk"
        )
        with scratch_scope(), self._segments.appending(label) as staging_dir:
            chunks = _with_chunk_offsets(
                _count_chunks(chunked, _starts_topic="bool_or(_is_new)")
            )
            extents = self._store_extents(staging_dir, self._extents_after(chunks))
            chunks, record_count = chunks.join(
                extents.select(*PARTITION, "start_offset"), list(PARTITION)
            ), _count_added_records(extents)
            # Route each chunk by a hashed position within it; otherwise all single-chunk partitions go to one task.
            repartitioned = self._deal(
                chunked,
                chunks,
                f"pmod(xxhash64({comma_separated(_CHUNK_KEYS)}), 65536) / 65536",
                record_count,
            )
            row_number_expr = f"row_number() OVER (PARTITION BY _task, {comma_separated(_CHUNK_KEYS)} ORDER BY {comma_separated(outgoing.order)})"
            with_offsets = repartitioned.selectExpr(
                "*",
                f"start_offset + _before + {row_number_expr} - 1 AS log_offset",
                f"{_TIMESTAMP_TYPE_CREATE_TIME} AS timestamp_type",
            )
            cast_exprs = [
                f"cast({name} AS {data_type}) AS {name}"
                for name, data_type in LOG_RECORD.items()
            ]
            self._segments.write(
                staging_dir, outgoing.encode(with_offsets).selectExpr(*cast_exprs)
            )
        return record_count

    def read(self, label: str = "*") -> DataFrame:
        """Read all records in batch mode, or only those from appends whose label matches a glob pattern."""
        return self._segments.read(label)

    def end_offsets(self, topics: Sequence[str] = ()) -> DataFrame:
        """Return the exclusive end offset of every partition."""
        return self._last_extents().selectExpr(*PARTITION, "end_offset")

    def stream(self, subscription: Subscription, checkpoint: str) -> DataFrame:
        """Stream existing and newly appended records that match the subscription."""
        return subscribe(
            self._segments.stream(subscription.max_records_per_batch),
            self,
            subscription,
            checkpoint,
        )

    def _assign_partitions(self, outgoing: OutgoingRecords) -> DataFrame:
        existing_partitions = (
            self.end_offsets()
            .groupBy("topic")
            .agg(*named_columns(_existing="sort_array(collect_list(log_partition))"))
        )
        partitions_expr = (
            f"coalesce(_existing, sequence(0, {self.new_topic_partitions - 1}))"
        )
        hash_expr = f"if(record_key IS NULL, xxhash64({comma_separated(outgoing.order)}), xxhash64(binary(record_key)))"
        return join_totals(
            outgoing.rows, existing_partitions, ["topic"], "left"
        ).selectExpr(
            "* EXCEPT (_existing)",
            "_existing IS NULL AS _is_new",
            f"{partitions_expr}[int(pmod({hash_expr}, size({partitions_expr})))] AS log_partition",
        )

    def _extents_with(self, chunks: DataFrame) -> DataFrame:
        return (
            chunks.withColumnRenamed("_end", "end_offset")
            .unionByName(self.end_offsets(), allowMissingColumns=True)
            .groupBy(*PARTITION)
            .agg(
                *named_columns(
                    end_offset="max(end_offset)",
                    start_offset="min(_first)",
                    records="coalesce(sum(_records), 0)",
                )
            )
        )

    def _extents_after(self, chunks: DataFrame) -> DataFrame:
        # Create all of a new topic's partitions up front, even empty ones, to keep the key-to-partition mapping stable.
        partitions_expr = f"if(_starts_topic, sequence(0, {self.new_topic_partitions - 1}), array(filled))"
        added_count_expr = "sum(if(filled = log_partition, _records, 0))"
        return (
            chunks.withColumnRenamed("log_partition", "filled")
            .selectExpr("*", f"explode({partitions_expr}) AS log_partition")
            .unionByName(self.end_offsets(), allowMissingColumns=True)
            .groupBy(*PARTITION)
            .agg(
                *named_columns(
                    start_offset="coalesce(max(end_offset), 0)",
                    records=added_count_expr,
                )
            )
            .selectExpr("*", "start_offset + records AS end_offset")
        )

    def _deal(
        self,
        records: DataFrame,
        chunks: DataFrame,
        chunk_fraction_expr: str,
        record_count: int,
    ) -> DataFrame:
        """Repartition records by relative position, so each batch reads a similar fraction of every log partition.

        The join strategy is hinted because the planner estimates the size of generated records from the few config
        rows they are expanded from, and would broadcast them all via the driver. The sort-merge join's task count is
        also explicit: it scales with the record count to keep task size bounded.
        """
        if (
            record_count <= MAX_BROADCAST_CHUNKS
            or chunks.count() <= MAX_BROADCAST_CHUNKS
        ):
            joined = join_totals(records, chunks.hint("broadcast"), _CHUNK_KEYS)
        else:
            num_sort_tasks = max(
                get_parallelism(self.spark), min_task_count(record_count)
            )
            joined = join_totals(
                records, chunks.hint("merge"), _CHUNK_KEYS, tasks=num_sort_tasks
            )
        num_tasks = self._segments.tasks_for(record_count)
        task_expr = f"least(int((_before + _records * ({chunk_fraction_expr})) / _total * {num_tasks}), {num_tasks - 1}) AS _task"
        return joined.selectExpr("*", task_expr).repartitionById(
            num_tasks, F.col("_task")
        )

    def _store_extents(self, staging_dir: str, extents: DataFrame) -> DataFrame:
        return write_table(extents, self._segments.folder / f"{staging_dir}/extents")

    def _last_extents(self, label: str = "*") -> DataFrame:
        paths = [
            self._segments.folder / f"{name}/extents"
            for name in self._segments.appends(label)[-1:]
        ]
        return read_paths(self.spark, _EXTENTS_SCHEMA, paths)


def _count_chunks(chunked: DataFrame, **agg_exprs: str) -> DataFrame:
    return chunked.groupBy(*_CHUNK_KEYS).agg(
        *named_columns(_records="count(*)", **agg_exprs)
    )


def _with_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Materialize the chunks with the preceding (``_before``) and total (``_total``) record counts per partition."""
    partition_clause = f"PARTITION BY {comma_separated(PARTITION)}"
    window_cols = named_columns(
        _before=f"sum(_records) OVER ({partition_clause} ORDER BY _chunk) - _records",
        _total=f"sum(_records) OVER ({partition_clause})",
    )
    return materialize(chunks.select("*", *window_cols), "chunks")


def _count_added_records(extents: DataFrame) -> int:
    return extents.selectExpr("coalesce(sum(records), 0)").first()[0]
