"""Maintenance commands for the ingested change table, intended to be run by a scheduler."""

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import DataFrame

from wakeline.cli import shared
from wakeline.functions.times import utc_now
from wakeline.maintenance.daily_counts import DailyCounts
from wakeline.maintenance.rewrites import compact, erase_deleted


def compact_table(options: Namespace) -> None:
    """Copy the change table, deduplicating replayed rows and compacting each day into a few files."""
    compact(_read_change_table(options), options.into, options.into_location)


def erase_from_table(options: Namespace) -> None:
    """Copy the change table, erasing the row images of customers who were deleted at the source."""
    erase_deleted(_read_change_table(options), options.into, options.into_location)


def rewrite_options(parser: ArgumentParser) -> None:
    """Add the options for ``compact_table`` and ``erase_from_table``."""
    shared.add_table_options(parser)
    parser.add_argument(
        "--into",
        required=True,
        metavar="TABLE",
        help="namespace.table of the new Parquet table",
    )
    parser.add_argument(
        "--into-location", required=True, metavar="PATH", help="its folder"
    )


def count_days(options: Namespace) -> None:
    """Incrementally update the daily change counts with rows written since the last run."""
    changes_df = _read_change_table(options)
    daily_counts = DailyCounts(changes_df.sparkSession, options.counts)
    daily_counts.update(
        changes_df, before=utc_now() - timedelta(seconds=options.settle_seconds)
    )
    shared.write_or_show(daily_counts.read(), options)


def count_options(parser: ArgumentParser) -> None:
    """Add the options for ``count_days``."""
    shared.add_table_options(parser)
    add = parser.add_argument
    add("--counts", required=True, metavar="PATH", help="folder of the stored counts")
    add(
        "--settle-seconds",
        type=float,
        default=600,
        help="longest time from a batch's write time until it is visible",
    )
    shared.add_output_options(parser)


def _read_change_table(options: Namespace) -> DataFrame:
    spark = shared.get_or_create_session(options)
    table = shared.get_change_table(spark, options)
    if options.location:
        shared.require_existing_path(spark, options.location)
        table.ensure()
    return table.read()
