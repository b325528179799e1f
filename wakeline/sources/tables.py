"""Read tables from a data directory and write results."""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from wakeline.schemas import TABLES, to_ddl
from wakeline.sources.files import Folder

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema, regardless of its partition layout."""
    return (
        spark.read.schema(to_ddl(TABLES[name]))
        .parquet(table_path(data_dir, name))
        .selectExpr(*TABLES[name])
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, either in one batch or ``files_per_batch`` files at a time."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only through a glob pattern.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{name}}}")


def read_paths(spark: SparkSession, schema: str, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files or directories into one DataFrame, which is empty if no paths are given."""
    if not paths:
        # limit(0) tells the optimizer that the relation is empty, so it can prune joins and unions with it.
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_once(
    rows: DataFrame,
    folder: Folder,
    load_id: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> list[str]:
    """Append rows under ``<partition_by>/load_id=<load_id>``. The write is idempotent per load ID.

    Rows are written to a hidden staging directory, marked complete, and then moved into place. A retry after
    any failure therefore either starts over or resumes the moves; visible files are never overwritten.
    Different loads can be written concurrently.

    Returns:
        The relative paths of the load's partitions. Only a retry scans the whole directory to find them.
    """
    stage_load = partial(write_draft, rows, folder, load_id, partition_by, file_format)
    return _publish_load(stage_load, folder, load_id, partition_by)


def write_draft(
    rows: DataFrame,
    folder: Folder,
    load_id: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> str:
    """Stage rows in a directory that readers and retries ignore, and return its name (phase 1 of ``append_once``)."""
    attempt_dir = f"{_staging_dir(load_id)}/{uuid.uuid4().hex}"
    writer = rows.selectExpr("*", f"'{load_id}' AS load_id").write.format(file_format)
    writer.partitionBy(*partition_by, "load_id").save(folder / attempt_dir)
    return attempt_dir


def append_draft(
    attempt_dir: str, folder: Folder, load_id: str, partition_by: Sequence[str] = ()
) -> list[str]:
    """Move staged rows into place, unless the load is already published (phase 2 of ``append_once``)."""
    return _publish_load(lambda: attempt_dir, folder, load_id, partition_by)


def _staging_dir(load_id: str) -> str:
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"a load id may hold letters, digits, hyphens and underscores only: {load_id}"
        )
    return f"_loads/{load_id}"


def _publish_load(
    stage_load: Callable[[], str],
    folder: Folder,
    load_id: str,
    partition_by: Sequence[str],
) -> list[str]:
    completion_markers = folder.glob(f"{_staging_dir(load_id)}/*/_complete")
    attempt_dir = (
        completion_markers[0].removesuffix("/_complete")
        if completion_markers
        else stage_load()
    )
    if not completion_markers:
        folder.create(f"{attempt_dir}/_complete")
    pattern = "/".join(
        [*(f"{column}=*" for column in partition_by), f"load_id={load_id}"]
    )
    pending_partitions = [
        name.removeprefix(f"{attempt_dir}/")
        for name in folder.glob(f"{attempt_dir}/{pattern}")
    ]
    for partition in pending_partitions:
        _finish_move(folder, f"{attempt_dir}/{partition}", partition)
    return folder.glob(pattern) if completion_markers else pending_partitions


def _finish_move(folder: Folder, source: str, target: str) -> None:
    """Move a partition. Object stores rename file by file, so this may need to resume an interrupted move."""
    if not folder.exists(target):
        folder.move(source, target)
        return
    for source_file in folder.glob(f"{source}/part-*"):
        if not folder.exists(target_file := target + source_file.removeprefix(source)):
            folder.move(source_file, target_file)


def materialize_on_driver(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate a small result, such as one row per log partition, into a driver-local DataFrame."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def collect_bounded(
    rows: DataFrame, description: str, limit: int = 10_000
) -> list[Row]:
    """Collect job metadata, such as topics or schema versions, and fail if it exceeds ``limit`` rows."""
    collected_rows = rows.take(limit + 1)
    if len(collected_rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected_rows
