"""Backfill the change table from log records in a single batch."""

from pyspark.sql import DataFrame

from wakeline.functions.times import utc_now
from wakeline.maintenance.reconciliation import reconcile
from wakeline.operators.landing import (
    DecodeOptions,
    find_corrupt_records,
    land,
    land_valid_records,
    with_write_time,
)
from wakeline.sources.change_table import ChangeTable, ParquetChangeTable
from wakeline.sources.tables import write_table


def backfill(
    records: DataFrame,
    table: ChangeTable,
    load_id: str,
    decode_options: DecodeOptions | None = None,
) -> None:
    """Append one row per record with a shared write timestamp, without deduplicating against existing rows."""
    table.append(with_write_time(land(records, decode_options), utc_now()), load_id)


def backfill_with_quarantine(
    records: DataFrame,
    table: ParquetChangeTable,
    load_id: str,
    quarantine_path: str,
    decode_options: DecodeOptions | None = None,
) -> DataFrame:
    """Append valid records, skip tombstones, and write corrupt records in full to a new quarantine table.

    Returns the quarantine table. Raises ``ReconciliationError`` if the three counts do not sum to the input count.
    """
    table.append(
        with_write_time(land_valid_records(records, decode_options), utc_now()), load_id
    )
    quarantine = write_table(
        find_corrupt_records(records, decode_options), quarantine_path
    )
    subsets = (
        table.stored().filter(f"load_id = '{load_id}'"),
        records.filter("record_value IS NULL"),
        quarantine,
    )
    reconcile(
        "landed, skipped and quarantined records",
        records.count(),
        sum(subset.count() for subset in subsets),
    )
    return quarantine
