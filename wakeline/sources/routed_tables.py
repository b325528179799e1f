"""Route changes to one change table per source table, creating tables on demand."""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.schemas import CHANGE, to_ddl
from wakeline.sources.change_table import (
    PARTITION_FIELDS,
    ParquetChangeTable,
    event_days,
    write_by_event_day,
)
from wakeline.sources.files import Folder

FALLBACK_ROUTE = "unrouted"

# Table names combine a readable slug with a hash of the exact source name. Source names may differ only
# in case or contain arbitrary characters, neither of which catalogs and file systems support.
_SOURCE_COLUMNS = "source_db, source_schema, source_table"
_SOURCE_SLUG_EXPR = f"left(lower(regexp_replace(concat_ws('_', {_SOURCE_COLUMNS}), '[^A-Za-z0-9]+', '_')), 60)"
_ROUTE_EXPR = f"""CASE
    WHEN source_db IS NULL OR source_schema IS NULL OR source_table IS NULL THEN '{FALLBACK_ROUTE}'
    ELSE concat_ws('_', 'from', {_SOURCE_SLUG_EXPR}, left(sha2(to_json(array({_SOURCE_COLUMNS})), 256), 24))
END"""


class RoutedChangeTables:
    """Parquet change tables that share a namespace and directory and are written as a single table.

    Changes with an incomplete source name are routed to the ``unrouted`` table.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark, self.namespace = spark, namespace
        self.folder = Folder(spark, location)
        self._tables: dict[str, ParquetChangeTable] = {}

    def ensure(self) -> None:
        """Create the namespace and the fallback table if they do not exist."""
        self.table(FALLBACK_ROUTE)

    def table(self, route: str) -> ParquetChangeTable:
        """Return the table for a route, creating it if it does not exist."""
        if route not in self._tables:
            table = ParquetChangeTable(
                self.spark, f"{self.namespace}.{route}", self.folder / f"route={route}"
            )
            table.ensure()
            self._tables[route] = table
        return self._tables[route]

    def append(self, changes: DataFrame, load_id: str) -> None:
        """Append each row to the table for its source, writing all tables in a single pass."""
        routed_df = changes.selectExpr(*CHANGE, f"{_ROUTE_EXPR} AS route")
        partitions_by_route = defaultdict(list)
        for partition_path in write_by_event_day(
            routed_df, self.folder, load_id, ["route"]
        ):
            route, _, partition = partition_path.removeprefix("route=").partition("/")
            partitions_by_route[route].append(partition)
        for route, partitions in partitions_by_route.items():
            self.table(route).register(partitions)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read all tables with a ``route`` column, optionally filtered to ``start <= event_ts < end``."""
        df = self.spark.read.schema(
            to_ddl({**CHANGE, "route": "string", **PARTITION_FIELDS})
        ).parquet(self.folder.path)
        return event_days(df, start, end)
