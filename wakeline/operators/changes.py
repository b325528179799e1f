"""Deduplication and ordering of changes in the append-only change table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.images import with_customer
from wakeline.plans.groups import first_per_group
from wakeline.plans.scratch import materialize
from wakeline.schemas import POSITION_KEYS, RECORD_KEYS

# The order in which the source database committed changes; nulls sort first.
SOURCE_ORDER = ("source_commit_scn", "ts_ms", *POSITION_KEYS)

IS_DELETE = "(op <=> 'd')"


def deduplicate_by_position(landed: DataFrame) -> DataFrame:
    """Keep the earliest-written row for each log position, dropping duplicates from replayed batches.

    Extract any required fields from the row images before calling this, to avoid shuffling the images.
    """
    return first_per_group(landed, POSITION_KEYS, ["iceberg_written_at"])


def effective_changes(landed: DataFrame, after_fields: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated changes that have a customer id and either are deletes or have an after image.

    Adds ``customer_id``, ``is_delete`` and an ``after`` struct containing the id and the requested fields.
    """
    return (
        deduplicate_by_position(with_customer(landed, after_fields))
        .selectExpr("*", f"{IS_DELETE} AS is_delete")
        .filter("customer_id IS NOT NULL AND (is_delete OR after IS NOT NULL)")
    )


def find_unlanded_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the log records whose position is not in the change table.

    The overlap is computed on position keys only. It is usually small enough to broadcast, which avoids
    shuffling the record values.
    """
    overlap = records.select(*RECORD_KEYS).join(
        landed.select(*POSITION_KEYS).toDF(*RECORD_KEYS).distinct(),
        list(RECORD_KEYS),
        "semi",
    )
    return records.join(materialize(overlap, "overlap"), list(RECORD_KEYS), "anti")
