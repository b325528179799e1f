"""Tests for the query plan properties that determine whether jobs scale."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.builders import (
    column,
    commit,
    create_df,
    get_physical_plan,
    record,
    sample,
)
from tests.support.folders import read_rows, write_tables
from tests.support.jobs import JOBS, check_result
from wakeline.functions import codec
from wakeline.functions.images import with_customer
from wakeline.operators.audit import (
    get_end_offsets_between_commits,
    get_lag_history,
    summarise_tracked_partitions,
)
from wakeline.sources.segments import SegmentFolder
from wakeline.sources.tables import read_table
from wakeline.streaming.progress import ProgressStore

# Jobs whose main work is a single query plan, returned as a lazy DataFrame.
RELATIONAL_JOBS = (
    "next_offsets log_end_offsets committed_offsets partition_lag lag_report offsets_to_json offset_gaps "
    "offsets_from_json snapshot_audit offset_samples lag_dashboard group_lag lag_check commit_rate lag_alerts "
    "stalled_consumers catch_up_estimate scrape_gaps partition_skew hot_keys_approx capped_backlog ingest_latency "
    "latency_percentiles_approx batch_metrics late_arrivals distinct_customers_approx producer_duplicates "
    "image_field_drift state_as_of daily_state_totals field_changes transaction_summary validate_load_jobs "
    "worker_fanout rate_schedule load_summary wire_format_census flatten_changes consume_delay backlog_age "
    "send_latency key_partition_moves pad_to_size"
).split()


@pytest.mark.parametrize(
    "name",
    [
        "partition_lag",
        "next_offsets",
        "offset_gaps",
        "offset_samples",
        "ingest_latency",
        "batch_metrics",
    ],
)
def test_offset_and_timestamp_jobs_prune_payload_columns(spark, folders, name):
    assert not re.search(
        "record_value|after_json|before_json",
        get_physical_plan(JOBS[name](spark, folders["sample"])),
    )


def test_panel_filters_are_pushed_down_to_scan(spark, folders):
    plan = get_physical_plan(
        JOBS["commit_rate"](spark, folders["sample"], group="lake-ingest")
    )
    assert (
        "EqualTo(scrape_job,kafka-exporter)" in plan
        and "EqualTo(consumer_group,lake-ingest)" in plan
    )


@pytest.mark.parametrize("name", ["decode_changes", "decode_by_registry"])
def test_filter_does_not_duplicate_decode_udf(spark, folders, name):
    plan = get_physical_plan(JOBS[name](spark, folders["sample"]).filter("op = 'd'"))
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


def test_filter_does_not_duplicate_json_parsing(spark, folders):
    snapshots_df = read_table(spark, folders["sample"], "offset_snapshots")
    changes_df = read_table(spark, folders["sample"], "landed_changes")
    assert (
        get_physical_plan(
            get_lag_history(snapshots_df).filter("NOT is_consistent")
        ).count("from_json(")
        == 1
    )
    assert (
        get_physical_plan(summarise_tracked_partitions(snapshots_df)).count(
            "from_json("
        )
        == 2
    )
    assert (
        get_physical_plan(with_customer(changes_df).filter("customer_id = '7'")).count(
            "from_json("
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "transaction_summary",
        "producer_duplicates",
        "field_changes",
        "daily_state_totals",
    ],
)
def test_json_row_images_are_pruned_before_shuffle(spark, folders, name):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(JOBS[name](spark, folders["sample"]))
    )
    assert shuffle_inputs and not any("_json#" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize(
    "name",
    [
        "customer_history",
        "image_chain_breaks",
        "out_of_order_changes",
        "customer_identity_clusters",
        "transaction_apply_groups",
    ],
)
def test_results_are_correct_when_hot_keys_span_many_partitions(
    spark, folders, as_if_large, name
):
    check_result(
        name, folders["awkward"], JOBS[name](spark, folders["awkward"]).toArrow()
    )


@pytest.mark.parametrize(
    "name", ["log_scan_from", "stream_current_state", "stream_partition_lag"]
)
def test_multi_file_tables_are_streamed_without_copying(spark, folders, tmp_path, name):
    for table in ("log_records", "offset_commits"):
        rows = pq.read_table(f"{folders['awkward']}/{table}.parquet")
        pq.write_to_dataset(
            rows, tmp_path / f"{table}.parquet", max_rows_per_file=70, row_group_size=70
        )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("*/*/*"))
    check_result(name, folders["awkward"], JOBS[name](spark, str(tmp_path)).toArrow())
    created_names = {
        path.name for path in set(scratch_dir.glob("*/*/*")) - existing_paths
    }
    assert "checkpoint" in created_names and not created_names & {
        "log",
        "log_records",
        "offset_commits",
    }


@pytest.mark.parametrize(
    "name",
    ["stream_ingest", "stream_resume", "stream_bounded", "stream_ingest_per_topic"],
)
def test_ingest_jobs_read_unordered_log_in_place_and_respect_batch_limit(
    spark, folders, tmp_path, name
):
    data_dir = tmp_path / "data folder"
    for table in ("log_records", "schema_versions"):
        rows = pq.read_table(f"{folders['awkward']}/{table}.parquet")
        unordered_rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
        pq.write_to_dataset(
            unordered_rows,
            data_dir / f"{table}.parquet",
            max_rows_per_file=170,
            row_group_size=70,
        )
    max_batch_size = len(read_rows(folders["awkward"], "log_records")) * 2 // 5
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("*/*"))
    check_result(
        name,
        folders["awkward"],
        JOBS[name](spark, str(data_dir), cap=max_batch_size).toArrow(),
    )

    created_dirs = set(scratch_dir.glob("*/*")) - existing_paths
    files = [file for folder in created_dirs for file in folder.rglob("part-*.parquet")]
    assert files and not any(
        "record_value" in pq.read_schema(file).names for file in files
    )
    (progress_dir,) = (
        folder / "progress" for folder in created_dirs if (folder / "progress").exists()
    )
    batch_sizes = column(ProgressStore(spark, str(progress_dir)).batches(), "records")
    assert len(batch_sizes) >= 3 and max(batch_sizes) <= max_batch_size


def test_alerts_are_correct_when_samples_are_skewed_to_one_series(
    spark, tmp_path, as_if_large
):
    rng = random.Random(1)
    samples = [
        sample(30 * n, int(n % 20 == 0), consumer_lag=rng.randint(0, 14))
        for n in range(5_000)
    ]
    data_dir = write_tables(tmp_path, group_samples=samples)
    check_result(
        "stream_lag_alerts",
        data_dir,
        JOBS["stream_lag_alerts"](spark, data_dir).toArrow(),
    )


@pytest.fixture
def log_writes(monkeypatch):
    """Capture the physical plan of each append to a file log."""
    plans, original_write = [], SegmentFolder.write

    def write_spy(folder, draft, df):
        plans.append(get_physical_plan(df))
        original_write(folder, draft, df)

    monkeypatch.setattr(SegmentFolder, "write", write_spy)
    return plans


def count_shuffles(column_name, plan):
    return len(re.findall(rf"\) Exchange\nInput.*{column_name}#", plan))


def count_broadcasts(column_name, plan):
    return len(re.findall(rf"\) BroadcastExchange\nInput.*{column_name}#", plan))


def test_resend_deduplication_writes_records_without_shuffling_payloads(
    spark, folders, log_writes
):
    JOBS["stream_dedupe_resends"](spark, folders["awkward"])
    _, *batch_plans = log_writes
    assert batch_plans and not any(
        count_shuffles("record_value", plan) for plan in batch_plans
    )


def test_records_between_commits_are_aggregated_into_one_row(spark):
    records = create_df(
        spark, "log_records", [record(second, seconds=second) for second in range(90)]
    )
    commits = create_df(
        spark, "offset_commits", [commit(1, 0, seconds=10), commit(2, 0, seconds=40)]
    )
    assert column(
        get_end_offsets_between_commits(records, commits).sort("committed_at"),
        "reached",
    ) == [11, 41, 60, 90]
