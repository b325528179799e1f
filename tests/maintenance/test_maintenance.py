"""Tests for maintenance of the change table and its derived tables."""

import pytest

from tests.support.awkward import DAY, HISTORY_START
from tests.support.builders import make_change, create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import at
from wakeline.jobs.monitoring import lag_hourly_rollup
from wakeline.jobs.workspace import Workspace
from wakeline.maintenance import rewrites
from wakeline.maintenance.daily_counts import DailyCounts
from wakeline.maintenance.reconciliation import ReconciliationError
from wakeline.operators.customers import states_from_table
from wakeline.schemas import CHANGE
from wakeline.sources.change_table import ParquetChangeTable
from wakeline.sources.tables import read_table
from wakeline.streaming.replica import customer_table


@pytest.fixture
def landed(spark, folders):
    return read_table(spark, folders["awkward"], "landed_changes")


def test_incremental_daily_counts_with_reruns_match_full_load(spark, landed, tmp_path):
    full_counts = DailyCounts(spark, str(tmp_path / "once"))
    incremental_counts = DailyCounts(spark, str(tmp_path / "steps"))
    full_counts.update(landed)
    for day in (-1, 3, 3, 1, 6.25, 99):
        incremental_counts.update(landed, at(day * DAY, HISTORY_START))
    assert incremental_counts.applied_through() == full_counts.applied_through()
    assert_same_rows(
        collect_rows(incremental_counts.read()), collect_rows(full_counts.read())
    )


def test_compaction_deduplicates_and_writes_one_file_per_small_partition(spark, landed):
    workspace = Workspace(spark, "test")
    compacted = rewrites.compact(
        landed.repartition(8), *workspace.table_address("once")
    )
    recompacted = rewrites.compact(
        compacted.read().drop("copies"), *workspace.table_address("twice")
    )
    assert len(compacted.folder.glob("*/*/*.parquet")) == len(
        compacted.folder.glob("event_date=*")
    )
    assert_same_rows(
        collect_rows(recompacted.read()),
        collect_rows(compacted.read().selectExpr(*CHANGE, "1L AS copies")),
    )


def test_rewrite_fails_reconciliation_on_row_loss(spark, monkeypatch):
    original_append = ParquetChangeTable.append
    monkeypatch.setattr(
        ParquetChangeTable,
        "append",
        lambda table, df, load_id: original_append(table, df.limit(1), load_id),
    )
    landed_df = create_df(spark, "landed_changes", [make_change(1), make_change(2)])
    for rewrite in (rewrites.compact, rewrites.erase_deleted):
        with pytest.raises(ReconciliationError):
            rewrite(landed_df, *Workspace(spark, "test").table_address("changes"))


@pytest.mark.parametrize("rewrite", [rewrites.compact, rewrites.erase_deleted])
def test_rewrite_rejects_source_name_or_location_as_target(spark, rewrite):
    workspace = Workspace(spark, "test")
    table, (new_name, new_location) = workspace.change_table(), workspace.table_address(
        "rewritten"
    )
    table.append(
        create_df(spark, "landed_changes", [make_change(1), make_change(2)]), "history"
    )
    for target in ((table.name, new_location), (new_name, table.folder.path)):
        with pytest.raises(FileExistsError, match="needs a new table"):
            rewrite(table.read(), *target)
    assert table.read().count() == 2


def test_erasure_fails_if_deleted_customer_row_image_remains(spark, monkeypatch):
    monkeypatch.setattr(
        rewrites,
        "erase_images",
        lambda df, deleted_df: df.selectExpr("*", "false AS is_erased"),
    )
    landed_df = create_df(
        spark, "landed_changes", [make_change(1, op="d", before_json='{"id":"7"}')]
    )
    with pytest.raises(ReconciliationError, match="images of deleted customers"):
        rewrites.erase_deleted(
            landed_df, *Workspace(spark, "test").table_address("changes")
        )


def test_hourly_rollup_is_idempotent(spark, folders, tmp_path):
    first_run, second_run = (
        collect_rows(lag_hourly_rollup(spark, folders["awkward"], str(tmp_path)))
        for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_customer_merge_is_idempotent(spark, landed, tmp_path):
    table = customer_table(spark, str(tmp_path))
    table.merge(states_from_table(landed), "first")
    expected_rows = collect_rows(table.read())
    table.merge(states_from_table(landed), "again")
    assert_same_rows(collect_rows(table.read()), expected_rows)
