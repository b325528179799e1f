"""Streaming jobs that scan the retained log, ingest it into change tables, or track consumer progress."""

import hashlib
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.codec import Codec
from wakeline.functions.documents import build_offsets_documents
from wakeline.functions.sql import named_columns, quoted
from wakeline.jobs.workspace import (
    REPLAY_RECORDS,
    Workspace,
    restartable_cap,
    run_with_restart,
)
from wakeline.maintenance.reconciliation import reconcile
from wakeline.operators.audit import summarise_tracked_partitions
from wakeline.operators.landing import DecodeOptions
from wakeline.operators.offsets import get_committed_offsets
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr
from wakeline.plans.scratch import materialize
from wakeline.schemas import LOG_RECORD, PARTITION, POSITION_KEYS, RECORD_KEYS, to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.log import BATCH_RECORDS, Log, Subscription
from wakeline.sources.registry import get_base_schema
from wakeline.sources.routed_tables import FALLBACK_ROUTE, RoutedChangeTables
from wakeline.sources.tables import append_once, collect_bounded, read_paths, read_table
from wakeline.streaming.ingest import IngestPipeline
from wakeline.streaming.metrics import BatchMetrics
from wakeline.streaming.progress import DEFAULT_GROUP, ProgressStore, start_tracking
from wakeline.streaming.runner import DRAIN, Batch, BatchStream

_KAFKA_PARTITION_COLUMNS = ["kafka_topic", "kafka_partition"]
_CONCURRENT_STREAMS = 8


def log_scan(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = ()
) -> DataFrame:
    """Subscribe to the given topics (all by default) and return every record the stream delivers.

    Returns one row per record, with its hex-encoded key and value size. Nothing is decoded, so this is a good first
    check on an unfamiliar log.
    """
    return _scan_log(spark, data_dir, topics=topics)


def log_scan_from(
    spark: SparkSession, data_dir: str, consumer_group: str = "risk-scoring"
) -> DataFrame:
    """Stream the log from a consumer group's committed offsets to list its unconsumed records.

    Partitions without a commit start at the earliest offset. The latest commit is used even if an earlier one was
    higher, and a starting offset that has expired or is past the log end is not an error. The output schema matches
    ``log_scan``.
    """
    commits = read_table(spark, data_dir, "offset_commits").filter(
        f"consumer_group = {quoted(consumer_group)}"
    )
    offsets_row = build_offsets_documents(
        get_committed_offsets(commits), [], "committed_offset"
    ).first()
    return _scan_log(spark, data_dir, starting_offsets=offsets_row.offsets_json)


def log_scan_capped(
    spark: SparkSession, data_dir: str, cap: int | None = None
) -> DataFrame:
    """Read the log in batches of at most ``cap`` records (a quarter of the log by default).

    Returns one row per record, with its batch number and batch size. Each record is delivered exactly once, in offset
    order within its partition. The cap keeps a large backlog from overloading a small cluster.
    """
    workspace = Workspace(spark, "capped-scan")
    cap = cap or max(
        1, math.ceil(read_table(spark, data_dir, "log_records").count() / 4)
    )
    records = _drain_log(workspace, *workspace.ordered_log(data_dir, cap))
    # The log may contain empty files. Batches made up only of those are skipped in the numbering.
    batch_sizes = records.groupBy("batch_no").agg(*named_columns(batch_rows="count(*)"))
    batch_ordering = ChunkedOrdering([], ["batch_no"], integer_chunk_expr("batch_no"))
    batches = batch_ordering.scan(
        batch_sizes, earlier=RunningAggregate("sum", "1", inclusive=False)
    )
    return join_totals(records, batches, ["batch_no"]).selectExpr(
        *RECORD_KEYS, "earlier AS batch_no", "batch_rows", f"{cap}L AS batch_cap"
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, strict: bool = False, cap: int = BATCH_RECORDS
) -> DataFrame:
    """Ingest the whole log into a new change table and return its rows.

    Each batch commits offsets and writes a snapshot. Every record produces one row, whether plain, framed, late or
    re-sent. Null or corrupt values produce null envelope columns; with ``strict``, a corrupt value fails the job.

    The log is read in place, at most ``cap`` records per batch; increase this on a large cluster. The ``ingest``
    command runs the same pipeline on a live log, with a default trigger interval of 30 seconds.
    """
    codec = Codec(get_base_schema(read_table(spark, data_dir, "schema_versions")))
    workspace = Workspace(spark, "ingest")
    pipeline = _ingest(workspace, *workspace.unordered_log(data_dir, cap))
    replace(pipeline, decoding=DecodeOptions(codec, strict=strict)).start(DRAIN).wait()
    return pipeline.table.read()


def stream_resume(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Test recovery by failing between an append and its commit, restarting twice, and returning the ingested rows.

    The second run replays the failed batch from the checkpoint, and the third finds no new records. The table is read
    without deduplication, so missing or duplicate rows stay visible. ``committed_offset`` is the latest commit for
    the row's partition.
    """
    workspace = Workspace(spark, "recovery-drill")
    pipeline = _ingest(
        workspace,
        *workspace.unordered_log(data_dir, restartable_cap(spark, data_dir, cap)),
    )
    with suppress(_InjectedFailure):
        replace(
            pipeline, progress=_FailingProgress(spark, pipeline.progress.path)
        ).start(DRAIN).wait()
    pipeline.start(DRAIN).wait()
    reconcile(
        "batches of a restart without new records", 0, pipeline.start(DRAIN).wait()
    )
    changes = pipeline.table.read().select(
        *POSITION_KEYS, "op", "source_commit_scn", "event_ts", "after_json"
    )
    return join_totals(
        changes,
        _get_committed_offsets(pipeline.progress).drop("runs"),
        _KAFKA_PARTITION_COLUMNS,
        "left",
    )


def stream_bounded(
    spark: SparkSession,
    data_dir: str,
    run_seconds: float = 0.5,
    cap: int = REPLAY_RECORDS,
) -> DataFrame:
    """Ingest the log in successive time-limited runs that share a checkpoint, and summarise each partition.

    This mirrors a scheduler running ingestion in fixed time slots. Each run stops at its time limit even if records
    are pending, and runs repeat until one finds no new data. ``runs`` counts the runs that wrote to each partition.
    """
    workspace = Workspace(spark, "bounded-ingest")
    pipeline = _ingest(
        workspace,
        *workspace.unordered_log(data_dir, restartable_cap(spark, data_dir, cap)),
    )
    pipeline.start().wait(run_seconds)
    while pipeline.start().wait(run_seconds):
        pass
    agg_exprs = named_columns(
        landed_rows="count(*)",
        first_offset="min(kafka_offset)",
        last_offset="max(kafka_offset)",
        last_event_ts="max(event_ts)",
    )
    partition_stats = (
        pipeline.table.read().groupBy(*_KAFKA_PARTITION_COLUMNS).agg(*agg_exprs)
    )
    return partition_stats.join(
        _get_committed_offsets(pipeline.progress), _KAFKA_PARTITION_COLUMNS, "left"
    )


def stream_ingest_per_topic(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Ingest topics concurrently into one table, and count rows by topic and event date.

    Each topic has its own stream, checkpoint and consumer group, so a stalled topic does not block the others.
    Streams never modify each other's rows, even though their batch numbers and event dates overlap. Rows without an
    event time are counted under a null date.
    """
    workspace = Workspace(spark, "ingest-per-topic")
    log, subscription = workspace.unordered_log(data_dir, cap)
    table = workspace.change_table()

    def ingest_topic(topic: str) -> None:
        progress = ProgressStore(
            spark, workspace / "progress", f"{DEFAULT_GROUP}-{topic}"
        )
        checkpoint = (
            f"{workspace.checkpoint}/{hashlib.sha256(topic.encode()).hexdigest()}"
        )
        IngestPipeline(
            log, table, checkpoint, progress, replace(subscription, topics=[topic])
        ).start(DRAIN).wait()

    topics = [
        row.topic
        for row in collect_bounded(
            log.end_offsets().select("topic").distinct(), "topics"
        )
    ]
    with ThreadPoolExecutor(_CONCURRENT_STREAMS) as pool:
        list(pool.map(ingest_topic, topics))
    agg_exprs = named_columns(
        landed_rows="count(*)",
        partitions="count(DISTINCT kafka_partition)",
        with_after_image="count(after_json)",
    )
    return table.stored().groupBy("kafka_topic", "event_date").agg(*agg_exprs)


def stream_progress_tracking(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Consume the log as a monitoring group and summarise each partition's lag from its snapshots.

    Each batch commits its next offsets and reports lag for the partitions it read. Returns one row per partition,
    with its latest offset and lag, snapshot count, and maximum lag.
    """
    workspace = Workspace(spark, "progress-tracking")
    progress = ProgressStore(spark, workspace / "progress")
    log, subscription = workspace.ordered_log(
        data_dir, restartable_cap(spark, data_dir, cap), RECORD_KEYS
    )
    start_tracking(log, subscription, progress, workspace.checkpoint, DRAIN).wait()
    return summarise_tracked_partitions(progress.snapshots())


def stream_batch_metrics(
    spark: SparkSession,
    data_dir: str,
    name: str = DEFAULT_GROUP,
    cap: int = REPLAY_RECORDS,
) -> DataFrame:
    """Ingest the log with a named stream that records per-batch metrics, and aggregate them by topic.

    The metrics can be queried while the stream runs. A topic's backlog is the number of records not yet ingested,
    and its throughput is based only on the duration of batches that included the topic.
    """
    workspace = Workspace(spark, "batch-metrics")
    topic_sizes = (
        read_table(spark, data_dir, "log_records")
        .groupBy("topic")
        .agg(*named_columns(size="count(*)"))
    )
    metrics = BatchMetrics(
        spark, workspace / "metrics", materialize(topic_sizes, "topic-sizes")
    )
    log, subscription = workspace.unordered_log(
        data_dir, restartable_cap(spark, data_dir, cap)
    )
    pipeline = IngestPipeline(
        log,
        workspace.change_table(),
        workspace.checkpoint,
        subscription=subscription,
        name=name,
        metrics=metrics,
    )
    run_with_restart(pipeline.start)
    return metrics.by_topic()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log once from the earliest offsets and once from the latest, and count each run's output.

    Starting from the latest offsets, the log's files still trigger a batch, but it is empty and writes no rows,
    commits or snapshots.
    """
    workspace = Workspace(spark, "empty-batches")
    log, subscription = workspace.unordered_log(data_dir, REPLAY_RECORDS)

    def ingest_and_count(starting_offsets: str) -> DataFrame:
        table = workspace.change_table(starting_offsets)
        progress = ProgressStore(spark, workspace / f"progress-{starting_offsets}")
        run_subscription = replace(subscription, starting_offsets=starting_offsets)
        IngestPipeline(
            log,
            table,
            f"{workspace.checkpoint}/{starting_offsets}",
            progress,
            run_subscription,
        ).start(DRAIN).wait()
        outputs = {
            "landed_rows": table.read(),
            "commits": progress.commits(),
            "snapshots": progress.snapshots(),
        }
        counts = {
            name: df.selectExpr("count(*)").scalar() for name, df in outputs.items()
        }
        records = read_table(spark, data_dir, "log_records")
        return records.selectExpr(
            f"'{starting_offsets}' AS starting_offsets", "count(*) AS log_records"
        ).withColumns(counts)

    return ingest_and_count("earliest").union(ingest_and_count("latest"))


def stream_route_by_source(
    spark: SparkSession, data_dir: str, cap: int = REPLAY_RECORDS
) -> DataFrame:
    """Route the log into one change table per source table, and summarise each table.

    This lets consumers read only the source table they need. Source names are matched exactly. Records with an
    incomplete source name go to a shared fallback table, which is reported with a null source.
    """
    workspace = Workspace(spark, "routing")
    log, subscription = workspace.unordered_log(
        data_dir, restartable_cap(spark, data_dir, cap)
    )
    tables = RoutedChangeTables(spark, workspace.namespace, workspace / "warehouse")
    run_with_restart(
        IngestPipeline(
            log, tables, workspace.checkpoint, subscription=subscription
        ).start
    )
    source_aggs = {
        name: f"max({name}) FILTER (WHERE route != '{FALLBACK_ROUTE}')"
        for name in ("source_db", "source_schema", "source_table")
    }
    agg_exprs = named_columns(
        **source_aggs,
        landed_rows="count(*)",
        deletes="count_if(op = 'd')",
        max_commit_scn="max(source_commit_scn)",
        last_event_ts="max(event_ts)",
    )
    return tables.read().groupBy("route").agg(*agg_exprs).drop("route")


class _InjectedFailure(Exception):
    """Simulated crash used to test checkpoint recovery."""


class _FailingProgress(ProgressStore):
    def record(
        self,
        offsets: DataFrame,
        log: Log,
        topics: Sequence[str],
        batch: Batch,
        at: datetime,
    ) -> None:
        raise _InjectedFailure(
            f"recovery drill: batch {batch.number} is appended but not committed"
        )


def _ingest(
    workspace: Workspace, log: Log, subscription: Subscription
) -> IngestPipeline:
    return IngestPipeline(
        log,
        workspace.change_table(),
        workspace.checkpoint,
        ProgressStore(workspace.spark, workspace / "progress"),
        subscription,
    )


def _get_committed_offsets(progress: ProgressStore) -> DataFrame:
    commits = progress.commits().withColumnsRenamed(
        dict(zip(PARTITION, _KAFKA_PARTITION_COLUMNS))
    )
    return commits.groupBy(*_KAFKA_PARTITION_COLUMNS).agg(
        *named_columns(
            committed_offset="max_by(next_offset, commit_seq)",
            runs="count(DISTINCT run_id)",
        )
    )


def _scan_log(
    spark: SparkSession, data_dir: str, **overrides: str | Sequence[str]
) -> DataFrame:
    workspace = Workspace(spark, "scan")
    log, subscription = workspace.unordered_log(data_dir, REPLAY_RECORDS)
    columns = (
        *RECORD_KEYS,
        "log_ts",
        "hex(record_key) AS key_hex",
        "octet_length(record_value) AS value_bytes",
    )
    return _drain_log(workspace, log, replace(subscription, **overrides), columns).drop(
        "batch_no", "load_id"
    )


def _drain_log(
    workspace: Workspace,
    log: Log,
    subscription: Subscription,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream the selected log columns to Parquet and read them back with each row's ``batch_no``."""
    output_dir = Folder(workspace.spark, workspace / "delivered")
    output_dir.create()

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        records = log.records_of(batch_df, subscription, workspace.checkpoint)
        append_once(
            records.selectExpr(*columns, f"{batch.number}L AS batch_no"),
            output_dir,
            batch.label,
        )

    BatchStream(
        log.stream(subscription, workspace.checkpoint),
        workspace.checkpoint,
        write_batch,
        DRAIN,
    ).wait()
    schema = (
        read_paths(workspace.spark, to_ddl(LOG_RECORD), [])
        .selectExpr(*columns, "0L AS batch_no")
        .schema
    )
    return workspace.spark.read.schema(schema).parquet(output_dir.path)
