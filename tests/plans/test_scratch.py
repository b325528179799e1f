"""Tests that scratch data is always written to shared storage and is cleaned up on scope exit."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from wakeline.plans.scratch import materialize, scratch_path, scratch_scope


def session_without_checkpoint_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_under_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert scratch_path(spark, "numbers") != scratch_path(spark, "numbers")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(session_without_checkpoint_folder("yarn"), "numbers")


def test_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_folder("local[2]")
    assert scratch_path(session, "numbers").startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once()


def get_storage_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).parent


def test_scope_deletes_own_tables_and_promotes_result_to_parent_scope(spark):
    existing_df = materialize(spark.range(1), "earlier")
    output_path = scratch_path(spark, "output")
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        with scratch_scope():
            intermediate_df = materialize(spark.range(5), "step")
            result_df = materialize(
                intermediate_df.filter("id > 1"), "result", is_result=True
            )
            other_thread_df = pool.submit(
                materialize, intermediate_df, "foreign"
            ).result()
        assert not get_storage_dir(intermediate_df).exists()
        result_df.write.parquet(output_path)
    assert not get_storage_dir(result_df).exists()
    assert [
        df.count()
        for df in (existing_df, other_thread_df, spark.read.parquet(output_path))
    ] == [1, 5, 3]


def test_scope_cleans_up_after_failure(spark):
    with pytest.raises(KeyError), scratch_scope():
        intermediate_df = materialize(spark.range(5), "step")
        raise KeyError
    assert not get_storage_dir(intermediate_df).exists()
    assert get_storage_dir(materialize(spark.range(5), "later")).exists()
