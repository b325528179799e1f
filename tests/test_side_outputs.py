"""Tests for the side outputs that jobs write in addition to the rows they return."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_rows
from tests.support.folders import read_rows
from tests.support.jobs import JOBS
from wakeline.schemas import LOG_RECORD, POSITION_KEYS, RECORD_KEYS


def index_by_columns(rows, key_columns=RECORD_KEYS):
    return {tuple(row[name] for name in key_columns): row for row in rows}


def test_quarantine_stores_corrupt_records_unchanged(spark, folders, tmp_path):
    reported = index_by_columns(
        collect_rows(
            JOBS["decode_quarantine"](spark, folders["awkward"], path=str(tmp_path))
        )
    )
    quarantined = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(*LOG_RECORD)
    )
    records_by_key = index_by_columns(read_rows(folders["awkward"], "log_records"))
    assert reported and index_by_columns(quarantined) == {
        key: records_by_key[key] for key in reported
    }


def test_valid_output_excludes_only_invalid_changes(spark, folders, tmp_path):
    invalid = collect_rows(
        JOBS["validate_changes"](
            spark, folders["awkward"], path=str(tmp_path / "checked")
        )
    )
    valid = collect_rows(
        spark.read.parquet(str(tmp_path / "checked/verdict=sound")).select(
            *POSITION_KEYS
        )
    )
    changes = index_by_columns(
        read_rows(folders["awkward"], "landed_changes"), POSITION_KEYS
    )
    assert (
        valid
        and index_by_columns(valid, POSITION_KEYS).keys()
        == changes.keys() - index_by_columns(invalid, POSITION_KEYS).keys()
    )


def test_stored_offsets_json_matches_restart_offsets(spark, folders, tmp_path):
    positions = JOBS["restart_from_snapshots"](
        spark, folders["awkward"], path=str(tmp_path)
    ).collect()
    stored = {
        (row.consumer_group, topic, int(partition), offset)
        for row in spark.read.json(str(tmp_path / "documents")).collect()
        for topic, offsets in json.loads(row.offsets_json).items()
        for partition, offset in offsets.items()
    }
    assert stored and stored == {
        (p.consumer_group, p.topic, p.log_partition, p.restart_offset)
        for p in positions
    }


@pytest.mark.parametrize(
    ("name", "fewest_batches"),
    [
        ("stream_current_state", 2),
        ("stream_change_bursts", 2),
        ("stream_partition_lag", 2),
        ("stream_window_counts", 1),
    ],
)
def test_live_table_is_updated_without_copying_payloads(
    spark, folders, name, fewest_batches
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("*/*"))
    JOBS[name](spark, folders["awkward"])
    (work_dir,) = (
        path
        for path in set(scratch_dir.glob("*/*")) - existing_paths
        if (path / "checkpoint").exists()
    )
    assert len(list(work_dir.glob("checkpoint/commits/[0-9]*"))) >= fewest_batches
    assert not any(
        "record_value" in pq.read_schema(file).names
        for file in work_dir.rglob("*.parquet")
    )
