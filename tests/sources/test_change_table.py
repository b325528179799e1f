"""Tests for the Parquet change table and per-source table routing."""

import uuid

import pytest

from tests.support.builders import make_change, column, create_df, get_physical_plan
from tests.support.folders import at
from wakeline.schemas import CHANGE
from wakeline.sources.change_table import ParquetChangeTable
from wakeline.sources.routed_tables import RoutedChangeTables

DAY = 86_400


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def table(spark, tmp_path, namespace):
    table = ParquetChangeTable(
        spark, f"{namespace}.changes", str(tmp_path / "my changes")
    )
    table.ensure()
    return table


def changes(spark, *event_seconds):
    rows = [
        make_change(offset, event_ts=None if value is None else at(value))
        for offset, value in enumerate(event_seconds)
    ]
    return create_df(spark, "landed_changes", rows)


def test_new_table_is_empty_and_matches_change_schema(table):
    assert table.read().dtypes == list(CHANGE.items())
    assert table.read().isEmpty()


def test_append_resolves_columns_by_name_and_partitions_by_utc_date(
    spark, table, tmp_path
):
    table.append(changes(spark, -0.001, 0, None).select(*reversed(CHANGE)), "first")
    partition_values = {
        path.name.removeprefix("event_date=")
        for path in (tmp_path / "my changes").glob("event_date=*")
    }
    assert partition_values == {
        "2025-03-13",
        "2025-03-14",
        "__HIVE_DEFAULT_PARTITION__",
    }
    assert column(table.read().sort("kafka_offset"), "event_ts") == [
        at(-0.001),
        at(0),
        None,
    ]


def test_append_is_idempotent_per_load_id(spark, table):
    for load_id, expected_count in (("first", 2), ("first", 2), ("second", 4)):
        table.append(changes(spark, 0, DAY), load_id)
        assert table.read().count() == expected_count


def test_ensure_preserves_existing_tables_and_files(spark, table, namespace):
    table.append(changes(spark, 0, None), "first")
    table.ensure()
    same_location_table = ParquetChangeTable(
        spark, f"{namespace}.adopted", table.folder.path
    )
    same_location_table.ensure()
    assert (table.read().count(), same_location_table.read().count()) == (2, 2)


def test_dropping_namespace_preserves_data_files(spark, table, namespace):
    table.append(changes(spark, 0), "first")
    spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
    table.ensure()
    assert table.read().count() == 1


def test_time_range_read_prunes_partitions(spark, table, tmp_path):
    table.append(changes(spark, -1, 0, 10, DAY - 1, DAY, None), "first")
    # Corrupt the files in all other partitions so the read fails unless they are pruned.
    for path in (tmp_path / "my changes").glob("event_date=*/*/*.parquet"):
        if "2025-03-14" not in str(path):
            path.write_bytes(b"not parquet")
    in_range_df = table.read(at(10), at(DAY))
    assert sorted(column(in_range_df, "kafka_offset")) == [2, 3]
    assert "PartitionFilters" in get_physical_plan(in_range_df)


def test_table_name_requires_namespace(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks a namespace"):
        ParquetChangeTable(spark, "changes", str(tmp_path)).ensure()


def test_routing_creates_table_per_source_on_first_append(spark, tmp_path, namespace):
    def append_and_count_rows(load_id, *sources):
        source_columns = ("source_db", "source_schema", "source_table")
        rows = [
            make_change(offset, **dict(zip(source_columns, source)))
            for offset, source in enumerate(sources)
        ]
        routed_tables.append(create_df(spark, "landed_changes", rows), load_id)
        catalog_tables = spark.sql(f"SHOW TABLES IN {namespace}").collect()
        return sorted(
            spark.table(f"{namespace}.{row.tableName}").count()
            for row in catalog_tables
        )

    routed_tables = RoutedChangeTables(spark, namespace, str(tmp_path))
    routed_tables.ensure()
    assert append_and_count_rows(
        "first", ("A", "B", "T"), ("A", "B", "T"), ("A", "B", "t")
    ) == [0, 1, 2]
    for _ in range(2):
        assert append_and_count_rows(
            "second", ("A", "B", "T"), ("A_B", "", "../T"), ("A", None, "T")
        ) == [1, 1, 1, 3]
