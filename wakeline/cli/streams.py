"""Commands for streaming a live log into tables and reading the output."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from wakeline.cli import shared
from wakeline.operators.audit import summarise_tracked_partitions
from wakeline.operators.customers import live_customers
from wakeline.operators.landing import FRAMINGS, DecodeOptions
from wakeline.operators.traffic import bursts
from wakeline.schemas import SERIES_KEYS
from wakeline.sources.change_table import ChangeTable
from wakeline.sources.log import Subscription
from wakeline.sources.routed_tables import RoutedChangeTables
from wakeline.streaming.activity import (
    key_activity_table,
    start_key_activity,
    start_window_counts,
    window_counts_table,
)
from wakeline.streaming.ingest import IngestPipeline
from wakeline.streaming.progress import DEFAULT_GROUP, ProgressStore
from wakeline.streaming.replica import customer_table, start_replica
from wakeline.streaming.runner import DRAIN, TRIGGER_SECONDS

# Maps each live table type to its factory and the transformation applied to its stored rows on read.
_LIVE_TABLES = {
    "replica": (customer_table, live_customers),
    "window-counts": (window_counts_table, lambda df: df),
    "bursts": (key_activity_table, bursts),
}


def ingest(options: Namespace) -> None:
    """Stream change events from a log into the change table."""
    spark = shared.get_or_create_session(options)
    _run_ingest(spark, shared.get_change_table(spark, options), options)


def ingest_options(parser: ArgumentParser) -> None:
    """Add the options for ``ingest``."""
    shared.add_table_options(parser)
    _add_ingest_options(parser)


def route(options: Namespace) -> None:
    """Stream change events from a log into one change table per source table."""
    spark = shared.get_or_create_session(options)
    _run_ingest(
        spark, RoutedChangeTables(spark, options.namespace, options.location), options
    )


def route_options(parser: ArgumentParser) -> None:
    """Add the options for ``route``."""
    parser.add_argument(
        "--namespace", required=True, help="namespace in which the tables are created"
    )
    parser.add_argument(
        "--location",
        required=True,
        metavar="PATH",
        help="folder for their Parquet files",
    )
    _add_ingest_options(parser)


def status(options: Namespace) -> None:
    """Report ingestion progress per partition from audit snapshots, highest consumer lag first."""
    spark = shared.get_or_create_session(options)
    status_df = summarise_tracked_partitions(
        ProgressStore(
            spark, shared.require_existing_path(spark, options.progress)
        ).snapshots()
    )
    shared.write_or_show(
        status_df.sort(status_df.consumer_lag.desc(), *SERIES_KEYS), options
    )


def status_options(parser: ArgumentParser) -> None:
    """Add the options for ``status``."""
    parser.add_argument(
        "progress", help="the ingest's folder of commits and audit snapshots"
    )
    shared.add_output_options(parser)


def follow(options: Namespace) -> None:
    """Incrementally update a customer replica, windowed change counts or per-key bursts from a log."""
    spark = shared.get_or_create_session(options)
    open_table, _ = _LIVE_TABLES[options.kind]
    records = shared.open_log(spark, options).stream(
        _build_subscription(options), options.checkpoint
    )
    stream_args = (
        records,
        open_table(spark, options.path),
        options.checkpoint,
        _get_trigger(options),
    )
    if options.kind == "bursts":
        stream = start_key_activity(*stream_args)
    else:
        start_stream = (
            start_replica if options.kind == "replica" else start_window_counts
        )
        stream = start_stream(*stream_args, decoding=_build_decoding(spark, options))
    stream.wait(options.run_seconds)


def follow_options(parser: ArgumentParser) -> None:
    """Add the options for ``follow``."""
    _add_live_table_options(parser)
    _add_stream_options(parser)


def show(options: Namespace) -> None:
    """Read a table maintained by `follow`, even while the stream is running."""
    spark = shared.get_or_create_session(options)
    open_table, transform = _LIVE_TABLES[options.kind]
    shared.write_or_show(
        transform(
            open_table(spark, shared.require_existing_path(spark, options.path)).read()
        ),
        options,
    )


def show_options(parser: ArgumentParser) -> None:
    """Add the options for ``show``."""
    _add_live_table_options(parser)
    shared.add_output_options(parser)


def _run_ingest(spark: SparkSession, table: ChangeTable, options: Namespace) -> None:
    log = shared.open_log(spark, options)
    progress = ProgressStore(
        spark, options.progress or f"{options.checkpoint}/progress", options.group
    )
    subscription = _build_subscription(options)
    decode_opts = _build_decoding(spark, options)
    pipeline = IngestPipeline(
        log,
        table,
        options.checkpoint,
        progress,
        subscription,
        decode_opts,
        name=options.group,
    )
    pipeline.start(_get_trigger(options)).wait(options.run_seconds)


def _add_ingest_options(parser: ArgumentParser) -> None:
    _add_stream_options(parser)
    add = parser.add_argument
    add(
        "--progress",
        metavar="PATH",
        help="folder for commits and audit snapshots, if not inside the checkpoint",
    )
    add(
        "--group",
        default=DEFAULT_GROUP,
        help="consumer group that progress is recorded for",
    )


def _add_live_table_options(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=_LIVE_TABLES, help="which table")
    parser.add_argument("path", help="folder of the table")


def _add_stream_options(parser: ArgumentParser) -> None:
    shared.add_log_options(parser)
    add = parser.add_argument
    add(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where the stream restarts from",
    )
    add(
        "--topic",
        action="append",
        default=[],
        help="topic to read; repeatable; all topics if left out",
    )
    add(
        "--starting-offsets",
        default=Subscription.starting_offsets,
        help="earliest, latest or an offsets document",
    )
    add(
        "--max-records",
        type=int,
        default=Subscription.max_records_per_batch,
        help="most records in one batch",
    )
    add(
        "--trigger-seconds",
        type=float,
        default=TRIGGER_SECONDS,
        help="time between batches",
    )
    add(
        "--run-seconds",
        type=float,
        default=0,
        help="stop after this time without draining; 0 for no limit",
    )
    add(
        "--drain",
        action="store_true",
        help="take what is there now without pausing, and then stop",
    )
    add(
        "--framing",
        choices=FRAMINGS,
        default=DecodeOptions.framing,
        help="how values are framed",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on a corrupt value instead of giving it a null envelope",
    )


def _build_decoding(spark: SparkSession, options: Namespace) -> DecodeOptions:
    return DecodeOptions(
        shared.build_codec(spark, options), options.framing, options.strict
    )


def _build_subscription(options: Namespace) -> Subscription:
    return Subscription(options.topic, options.starting_offsets, options.max_records)


def _get_trigger(options: Namespace) -> float | None:
    return DRAIN if options.drain else options.trigger_seconds
