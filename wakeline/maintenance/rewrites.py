"""Change table rewrites. Each writes and validates a new table without modifying its input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import comma_separated, named_columns
from wakeline.functions.times import DAY, period_number
from wakeline.maintenance.reconciliation import reconcile
from wakeline.operators.changes import effective_changes, deduplicate_by_position
from wakeline.operators.customers import (
    erase_images,
    newest_states,
    find_rows_for_customers,
    states_from_table,
)
from wakeline.plans.scratch import materialize, scratch_scope
from wakeline.schemas import CHANGE, POSITION_KEYS
from wakeline.sources.change_table import ParquetChangeTable


def compact(landed: DataFrame, name: str, location: str) -> ParquetChangeTable:
    """Compact the table into few files per day, keeping each position's earliest row and its row count as ``copies``."""
    earliest_rows = landed.groupBy(*POSITION_KEYS).agg(
        *named_columns(
            row=f"min_by(struct({comma_separated(CHANGE)}), iceberg_written_at)",
            copies="count(*)",
        )
    )
    table = _create_empty_table(
        landed.sparkSession, name, location, {"copies": "bigint"}
    )
    table.append(earliest_rows.selectExpr("row.*", "copies"), "compacted")

    # Position checksums weighted by copy count must match. Comparing them avoids joining or shuffling the rows.
    def compute_checksum(df: DataFrame, weight_expr: str) -> tuple:
        hash_expr = (
            f"cast(xxhash64({comma_separated(POSITION_KEYS)}) AS decimal(19, 0))"
        )
        return tuple(
            df.selectExpr(
                f"sum({weight_expr})", f"sum({hash_expr} * {weight_expr})"
            ).first()
        )

    reconcile(
        "rows and checksum of positions",
        compute_checksum(landed, "1L"),
        compute_checksum(table.read(), "copies"),
    )
    return table


@scratch_scope()
def erase_deleted(landed: DataFrame, name: str, location: str) -> ParquetChangeTable:
    """Rewrite all rows, erasing the images of customers whose latest change is a delete. No list of their ids is kept."""
    deleted_customers = materialize(
        newest_states(states_from_table(landed))
        .filter("NOT is_live")
        .select("customer_id"),
        "gone",
    )
    table = _create_empty_table(
        landed.sparkSession, name, location, {"is_erased": "boolean"}
    )
    table.append(erase_images(landed, deleted_customers), "erased")

    reconcile("rows", landed.count(), table.read().count())
    reconcile(
        "rows with images of deleted customers",
        0,
        find_rows_for_customers(table.read(), deleted_customers).count(),
    )
    return table


def compact_expired_changes(
    landed: DataFrame, name: str, location: str, retention_days: int
) -> DataFrame:
    """Write the changes within the retention period, plus each customer's latest expired change as a baseline.

    Retention counts back from the table's latest write date, using event time with log time as a fallback. Deletes are
    also kept as baselines, so a late-arriving change cannot recreate a deleted customer. Returns the new table's rows
    with an ``is_baseline`` column.
    """
    latest_day = landed.selectExpr(
        f"coalesce(max({period_number('iceberg_written_at', DAY)}), 0)"
    ).first()[0]
    is_expired = f"{period_number('coalesce(event_ts, kafka_timestamp)', DAY)} < {latest_day - retention_days}"
    baselines = newest_states(effective_changes(landed).filter(is_expired)).select(
        *CHANGE
    )
    table = _create_empty_table(landed.sparkSession, name, location, {})
    table.append(
        deduplicate_by_position(landed)
        .filter(f"NOT ({is_expired})")
        .unionByName(baselines),
        "retained",
    )

    def compute_checksum(df: DataFrame) -> tuple:
        hash_expr = f"cast(xxhash64(customer_id, {comma_separated(POSITION_KEYS)}) AS decimal(19, 0))"
        return tuple(
            newest_states(effective_changes(df))
            .selectExpr("count(*)", f"sum({hash_expr})")
            .first()
        )

    reconcile(
        "customers and checksum of their last changes",
        compute_checksum(landed),
        compute_checksum(table.read()),
    )
    return table.read().selectExpr("*", f"{is_expired} AS is_baseline")


def _create_empty_table(
    spark: SparkSession, name: str, location: str, annotations: Mapping[str, str]
) -> ParquetChangeTable:
    """Create an empty table. Reject an existing one: it could be the input, and appending would duplicate its rows."""
    table = ParquetChangeTable(spark, name, location, annotations)
    if spark.catalog.tableExists(name) or table.folder.glob("*"):
        raise FileExistsError(
            f"a rewrite needs a new table and folder, but {name} or {location} is in use"
        )
    table.ensure()
    return table
