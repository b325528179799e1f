"""A keyed Parquet table whose upsert cost scales with the size of the update rather than the table."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import timestamp_literal, utc_now
from wakeline.plans.groups import with_group_totals
from wakeline.sources.files import Folder
from wakeline.sources.tables import read_paths


class _Version(NamedTuple):
    """A version directory covering merges ``since`` through ``number``, inclusive."""

    number: int
    since: int
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.since:09d}-{self.label}"


class MergedTable:
    """A merge-on-read table stored as a few versions of decreasing size.

    Each version is labeled and published with an atomic rename, so merges are idempotent and
    readers never see a partial write.

    Args:
        combine: Reduces any mix of stored and new rows to one row per key. The result must not depend on
            how the rows are split across calls. If omitted, the table is append-only.
        fan_in: Number of versions compacted into one at each compaction level.
            Read and write amplification grow logarithmically with the number of merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        fan_in: int = 16,
    ):
        if fan_in < 2:
            raise ValueError("a fold takes two versions at least")
        self.spark = spark
        self.schema = schema
        self.combine = combine
        self.fan_in = fan_in
        self.folder = Folder(spark, path)

    def has(self, label: str) -> bool:
        """Return whether a merge or replace with this label has been committed."""
        return _has_label(self._versions(), label)

    def merge(self, rows: DataFrame, label: str, is_combined: bool = False) -> None:
        """Upsert the rows, unless this label has already been committed.

        Args:
            is_combined: Whether the input already has one row per key, which avoids a shuffle.
        """
        versions = self._versions()
        if _has_label(versions, label):
            return
        number, span = _next_version_number(versions), 1
        while (number + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [
            version
            for version in _get_live_versions(versions)
            if version.number > number - span
        ]
        if to_compact:
            self._write(
                self.combine(self._read(to_compact).unionByName(rows)),
                _Version(number, to_compact[0].since, label),
            )
        else:
            self._write(
                rows if is_combined else self.combine(rows),
                _Version(number, number, label),
            )

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with the rows, unless this label has already been committed."""
        versions = self._versions()
        if not _has_label(versions, label):
            self._write(rows, _Version(_next_version_number(versions), 0, label))

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later merges."""
        versions = _get_live_versions(self._versions())
        return (
            self.combine(self._read(versions))
            if len(versions) > 1
            else self._read(versions)
        )

    def read_uncombined(self) -> DataFrame:
        """Return the stored rows, possibly several per key, so callers can filter before combining."""
        return self._read(_get_live_versions(self._versions()))

    def superseded(self) -> list[str]:
        """Return the paths of versions that new readers no longer use and that can be expired."""
        versions = self._versions()
        live_versions = _get_live_versions(versions)
        return [
            self.folder / version.name
            for version in versions
            if version not in live_versions
        ]

    def _read(self, versions: list[_Version]) -> DataFrame:
        return read_paths(
            self.spark,
            self.schema,
            [self.folder / version.name for version in versions],
        )

    def _write(self, rows: DataFrame, version: _Version) -> None:
        with self.folder.publishing(version.name) as staging_dir:
            rows.write.parquet(self.folder / staging_dir)

    def _versions(self) -> list[_Version]:
        parts = (name.split("-", 2) for name in self.folder.glob("[0-9]*"))
        return [
            _Version(int(number), int(since), label) for number, since, label in parts
        ]


class PeriodTable:
    """A table that is overwritten by period, where a period is one value of the given column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, period_column: str):
        self.period = period_column
        self._table = MergedTable(
            spark, path, f"{schema}, stored_at timestamp", self._newest
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the periods present in the rows, leaving other periods unchanged."""
        timestamped_df = rows.selectExpr(
            "*", f"{timestamp_literal(utc_now())} AS stored_at"
        )
        self._table.merge(timestamped_df, uuid.uuid4().hex, is_combined=True)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read().drop("stored_at")

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            with_group_totals(df, [self.period], last="max(stored_at)")
            .filter("stored_at = last")
            .drop("last")
        )


def _has_label(versions: list[_Version], label: str) -> bool:
    return any(version.label == label for version in versions)


def _next_version_number(versions: list[_Version]) -> int:
    return versions[-1].number + 1 if versions else 0


def _get_live_versions(versions: list[_Version]) -> list[_Version]:
    live_versions: list[_Version] = []
    for version in reversed(versions):
        if not live_versions or version.number < live_versions[0].since:
            live_versions.insert(0, version)
    return live_versions
