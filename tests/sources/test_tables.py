"""Tests for reading and writing derived tables, snapshots and specifications."""

import json

import pytest

from tests.support.builders import column, create_df
from tests.support.folders import at
from wakeline.functions.sql import named_columns
from wakeline.sources.files import Folder
from wakeline.sources.merged_table import MergedTable, PeriodTable
from wakeline.sources.snapshots import read_snapshots
from wakeline.sources.tables import append_once, collect_bounded

COUNTS_SCHEMA = "key string, total bigint"


def add_up(rows):
    return rows.groupBy("key").agg(*named_columns(total="sum(total)"))


def get_scanned_versions(table):
    return {path.split("/")[-2] for path in table.read().inputFiles()}


def test_merge_is_idempotent_per_label_before_and_after_compaction(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fan_in=3)
    assert table.read().isEmpty()
    for label in ("a", "b", "a", "c", "b", "d"):
        table.merge(
            create_df(spark, COUNTS_SCHEMA, [("all", 1), ("all", 1), (label, 1)]), label
        )
    assert dict(table.read().collect()) == {"all": 8, "a": 1, "b": 1, "c": 1, "d": 1}
    assert get_scanned_versions(table) == {
        "000000002-000000000-c",
        "000000003-000000003-d",
    }
    assert [path.split("/")[-1] for path in table.superseded()] == [
        "000000000-000000000-a",
        "000000001-000000001-b",
    ]


def test_compaction_write_amplification_is_logarithmic(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fan_in=2)
    for merge_count in range(1, 12):
        table.merge(
            create_df(
                spark, COUNTS_SCHEMA, [(f"key {merge_count}", merge_count), ("all", 1)]
            ),
            f"batch-{merge_count}",
        )
        assert len(get_scanned_versions(table)) == merge_count.bit_count()
    assert dict(table.read().collect()) == {
        "all": 11,
        **{f"key {number}": number for number in range(1, 12)},
    }
    assert spark.read.parquet(f"{tmp_path}/*").filter("key = 'key 1'").count() == len(
        [1, 2, 4, 8]
    )


def test_compaction_does_not_restore_replaced_rows(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, fan_in=2)
    for label in "abcdefg":
        write = table.replace if label == "e" else table.merge
        write(create_df(spark, COUNTS_SCHEMA, [(label, 1)]), label)
    assert dict(table.read().collect()) == dict.fromkeys("efg", 1)


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up)
    with pytest.raises(Exception, match="out of luck"):
        table.merge(
            spark.range(1).selectExpr(
                "'x' AS key", "bigint(raise_error('out of luck')) AS total"
            ),
            "a",
        )
    before_retry_df = table.read()
    table.merge(create_df(spark, COUNTS_SCHEMA, [("x", 5)]), "a")
    assert (before_retry_df.count(), dict(table.read().collect())) == (0, {"x": 5})


def test_publishing_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_bytes("taken/file", b"first")
    with pytest.raises(FileExistsError), folder.publishing("taken") as staging_dir:
        folder.write_bytes(f"{staging_dir}/file", b"second")
    assert folder.read_bytes("taken/file") == b"first"


def test_retry_completes_load_interrupted_between_partitions(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    original_move = Folder.move

    def move_then_fail(*args):
        original_move(*args)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "move", move_then_fail)
        append_once(
            create_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)]),
            folder,
            "load",
            ["key"],
        )
    assert column(spark.read.parquet(str(tmp_path)), "key") == ["a"]
    partitions = append_once(
        create_df(spark, COUNTS_SCHEMA, [("a", 2), ("b", 2)]), folder, "load", ["key"]
    )
    assert partitions == ["key=a/load_id=load", "key=b/load_id=load"]
    assert dict(spark.read.parquet(str(tmp_path)).select("key", "total").collect()) == {
        "a": 1,
        "b": 1,
    }


def test_rejects_path_glob_or_empty_load_id(spark, tmp_path):
    for load_id in ("../up", "*", ""):
        with pytest.raises(ValueError, match="a load id may hold"):
            append_once(spark.range(1), Folder(spark, str(tmp_path)), load_id)


def test_rerun_overwrites_only_matching_periods(spark, tmp_path):
    schema = "hour timestamp, text string"

    def replace_and_read(*rows):
        table = PeriodTable(spark, str(tmp_path), schema, "hour")
        table.replace(
            create_df(spark, schema, [(at(hour * 3_600), text) for hour, text in rows])
        )
        return sorted(column(table.read(), "text"))

    assert replace_and_read((-1, "a"), (0, "b"), (1, "c"), (1, "d")) == [
        "a",
        "b",
        "c",
        "d",
    ]
    for _ in range(2):
        assert replace_and_read((1, "e"), (30, "f")) == ["a", "b", "e", "f"]


def test_reads_folder_with_one_file_per_snapshot(spark, tmp_path):
    (tmp_path / "1741-abc.json").write_text(
        json.dumps({"consumer_group": "g", "offsets_json": '{"a": {"0": 1}}'})
    )
    snapshot = read_snapshots(spark, str(tmp_path)).first()
    assert tuple(snapshot) == ("1741-abc.json", "g", '{"a": {"0": 1}}', None, None)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "topics", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 topics"):
        collect_bounded(spark.range(4), "topics", limit=3)
