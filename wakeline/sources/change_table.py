"""The append-only change table, partitioned by UTC event date."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import quoted
from wakeline.functions.times import timestamp_literal, utc_date
from wakeline.schemas import CHANGE, to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.tables import append_draft, append_once, write_draft

PARTITION_FIELDS = {"event_date": "date", "load_id": "string"}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ChangeTable(Protocol):
    """A table with the ``schemas.CHANGE`` schema."""

    def ensure(self) -> None:
        """Create the namespace and table if they do not exist, leaving existing ones unchanged."""

    def append(self, changes: DataFrame, load_id: str) -> None:
        """Append rows by column name. Idempotent per ``load_id``."""

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all rows, or those with ``start <= event_ts < end``, pruning partitions outside that range."""


class ParquetChangeTable:
    """A change table stored as plain Parquet, partitioned by event date and then by load ID.

    Plain Parquet has no transactions. Giving each load its own partitions lets a retry complete a
    partial write, and lets several streams write concurrently.

    Args:
        name: ``namespace.table`` in the session's catalog.
        location: Root directory of the table.
        extra_columns: Additional ``{name: type}`` columns that record how a rewritten table was processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        extra_columns: Mapping[str, str] | None = None,
    ):
        self.spark, self.name = spark, name
        self.columns = {**CHANGE, **(extra_columns or {})}
        self.folder = Folder(spark, location)

    def ensure(self) -> None:
        """Create the namespace and table if they do not exist, recovering any partitions already at the location."""
        # Dropping a namespace deletes its directory, so give a new namespace its own empty one next to the table.
        namespace = _get_namespace(self.name)
        namespace_location = f"{self.folder.path.rpartition('/')[0]}/_{namespace}.db"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quoted(namespace_location)}"
        )
        if not self.spark.catalog.tableExists(self.name):
            self.folder.create()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl({**self.columns, **PARTITION_FIELDS})}) USING parquet "
                f"PARTITIONED BY ({', '.join(PARTITION_FIELDS)}) LOCATION {quoted(self.folder.path)}"
            )
            self.register(self.folder.glob("event_date=*/load_id=*"))

    def append(self, changes: DataFrame, load_id: str) -> None:
        """Append rows by column name. Idempotent per ``load_id``."""
        self.register(
            write_by_event_day(changes.selectExpr(*self.columns), self.folder, load_id)
        )

    def write_draft(self, changes: DataFrame, load_id: str) -> str:
        """Stage a load's files without committing them, and return the staging directory name."""
        return write_draft(
            _rebalance_by_event_day(changes.selectExpr(*self.columns)),
            self.folder,
            load_id,
            ["event_date"],
        )

    def append_draft(self, staging_dir: str, load_id: str) -> None:
        """Commit a staged load to the table. Idempotent per ``load_id``."""
        self.register(append_draft(staging_dir, self.folder, load_id, ["event_date"]))

    def register(self, partition_dirs: Iterable[str]) -> None:
        """Register partitions in the catalog, given their directories relative to the table root."""
        partition_specs = []
        for partition_dir in partition_dirs:
            event_date, load_id = (
                part.partition("=")[2] for part in partition_dir.split("/")
            )
            date_literal = (
                "NULL" if event_date == _NULL_PARTITION else quoted(event_date)
            )
            location = quoted(self.folder / partition_dir)
            partition_specs.append(
                f"PARTITION (event_date = {date_literal}, load_id = {quoted(load_id)}) LOCATION {location}"
            )
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def stored(self) -> DataFrame:
        """Return all rows, including the ``event_date`` and ``load_id`` partition columns."""
        return self.spark.table(self.name)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all rows, or those with ``start <= event_ts < end``, pruning partitions outside that range."""
        return event_days(self.stored(), start, end)


class IcebergChangeTable:
    """A change table in an Iceberg catalog (see ``session.iceberg_settings``).

    Args:
        name: ``catalog.namespace.table``.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def ensure(self) -> None:
        """Create the namespace and table if they do not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_get_namespace(self.name)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(CHANGE)}) USING iceberg PARTITIONED BY (days(event_ts))"
        )

    def append(self, changes: DataFrame, load_id: str) -> None:
        """Append rows in a single commit tagged with ``load_id``, unless a snapshot with that load ID exists."""
        snapshots = self.spark.table(f"{self.name}.snapshots").filter(
            f"summary['load-id'] = {quoted(load_id)}"
        )
        if snapshots.isEmpty():
            changes.selectExpr(*CHANGE).writeTo(self.name).option(
                "snapshot-property.load-id", load_id
            ).append()

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all rows, or those with ``start <= event_ts < end``. Iceberg handles partition pruning."""
        return _filter_event_range(self.spark.table(self.name), start, end)


def write_by_event_day(
    changes: DataFrame, folder: Folder, load_id: str, routing_cols: Sequence[str] = ()
) -> list[str]:
    """Write a load in the ``ParquetChangeTable`` layout, with one table per distinct value of ``routing_cols``.

    Rebalancing writes one file for a low-volume day and splits a high-volume day across as many tasks as needed.

    Returns:
        The names of the load's partitions.
    """
    return append_once(
        _rebalance_by_event_day(changes, routing_cols),
        folder,
        load_id,
        [*routing_cols, "event_date"],
    )


def event_days(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter rows in the ``ParquetChangeTable`` layout to ``start <= event_ts < end``, with partition pruning."""
    filtered = _filter_event_range(df, start, end)
    if start:
        filtered = filtered.filter(
            f"event_date >= {utc_date(timestamp_literal(start))}"
        )
    if end:
        filtered = filtered.filter(
            f"event_date <= {utc_date(timestamp_literal(end - timedelta.resolution))}"
        )
    return filtered.drop(*PARTITION_FIELDS)


def _rebalance_by_event_day(
    changes: DataFrame, routing_cols: Sequence[str] = ()
) -> DataFrame:
    return changes.selectExpr("*", f"{utc_date('event_ts')} AS event_date").hint(
        "rebalance", *routing_cols, "event_date"
    )


def _get_namespace(table_name: str) -> str:
    namespace = table_name.rpartition(".")[0]
    if not namespace:
        raise ValueError(f"the table name {table_name} lacks a namespace")
    return namespace


def _filter_event_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        df = df.filter(f"event_ts >= {timestamp_literal(start)}")
    if end:
        df = df.filter(f"event_ts < {timestamp_literal(end)}")
    return df
