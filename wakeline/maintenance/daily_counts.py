"""A table of daily change counts, updated incrementally from newly written rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import named_columns
from wakeline.functions.times import timestamp_literal
from wakeline.operators.changes import deduplicate_by_position
from wakeline.operators.ingest_health import EVENT_DATE
from wakeline.plans.scratch import materialize
from wakeline.schemas import to_ddl
from wakeline.sources.files import Folder
from wakeline.sources.tables import read_paths

_GROUP_FIELDS = {
    "event_date": "date",
    "source_db": "string",
    "source_schema": "string",
    "source_table": "string",
    "op": "string",
}
_SUMMARY_SCHEMA = to_ddl(
    {**_GROUP_FIELDS, "changes": "bigint", "last_written_at": "timestamp"}
)

# Counted positions are tracked in a bitmap: one bit per offset, 64 consecutive offsets per word.
_BITMAP_KEY_FIELDS = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "word": "bigint",
}
_OFFSET_BITMAP_SCHEMA = to_ddl({**_BITMAP_KEY_FIELDS, "bits": "bigint"})
_OFFSET_BITMAP_EXPRS = (
    "shiftright(kafka_offset, 6) AS word",
    "shiftleft(1L, int(kafka_offset & 63)) AS bit",
)


class DailyCounts:
    """Change counts by event date, source and op, stored in a directory.

    Each update creates a version, named after its high-water mark (the latest write time it covers) and
    published with an atomic rename. A version holds the full summary and the newly counted positions,
    so later updates can detect replays without rescanning old changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def applied_through(self) -> int | None:
        """Return the latest write time applied, in epoch microseconds, or None before the first update."""
        return max(
            (int(name.partition("-")[2]) for name in self.folder.glob("through-*")),
            default=None,
        )

    def read(self) -> DataFrame:
        """Read the current summary."""
        watermark = self.applied_through()
        paths = (
            [] if watermark is None else [self.folder / f"through-{watermark}/summary"]
        )
        return read_paths(self.spark, _SUMMARY_SCHEMA, paths)

    def update(self, landed: DataFrame, before: datetime | None = None) -> None:
        """Count the rows written since the last update. Late-arriving rows update the counts of earlier days.

        Args:
            before: Defer rows written at or after this time to the next update. During ingestion, set this a few
                batches in the past, because a batch is timestamped before it becomes visible.
        """
        watermark = self.applied_through()
        if watermark is not None:
            landed = landed.filter(
                f"iceberg_written_at > timestamp_micros({watermark}L)"
            )
        if before is not None:
            landed = landed.filter(f"iceberg_written_at < {timestamp_literal(before)}")
        new_watermark = landed.selectExpr(
            "unix_micros(max(iceberg_written_at))"
        ).first()[0]
        if new_watermark is None:
            return

        changes = deduplicate_by_position(
            landed.filter(f"iceberg_written_at <= timestamp_micros({new_watermark}L)")
        )
        changes = changes.selectExpr("*", EVENT_DATE, *_OFFSET_BITMAP_EXPRS)
        if watermark is not None:
            bitmap_paths = [
                self.folder / name for name in self.folder.glob("through-*/counted")
            ]
            bitmaps = read_paths(self.spark, _OFFSET_BITMAP_SCHEMA, bitmap_paths)
            merged_bitmap = bitmaps.groupBy(*_BITMAP_KEY_FIELDS).agg(
                *named_columns(bits="bit_or(bits)")
            )
            changes = changes.join(
                merged_bitmap, list(_BITMAP_KEY_FIELDS), "left"
            ).filter("coalesce(bits & bit, 0) = 0")
        new_changes = materialize(
            changes.selectExpr(
                *_GROUP_FIELDS, "iceberg_written_at", *_BITMAP_KEY_FIELDS, "bit"
            ),
            "increment",
        )

        summary = (
            new_changes.selectExpr(
                *_GROUP_FIELDS, "1L AS changes", "iceberg_written_at AS last_written_at"
            )
            .unionByName(self.read())
            .groupBy(*_GROUP_FIELDS)
            .agg(
                *named_columns(
                    changes="sum(changes)", last_written_at="max(last_written_at)"
                )
            )
        )
        with self.folder.publishing(f"through-{new_watermark}") as staging_name:
            summary.write.parquet(self.folder / f"{staging_name}/summary")
            new_changes.groupBy(*_BITMAP_KEY_FIELDS).agg(
                *named_columns(bits="bit_or(bit)")
            ).write.parquet(self.folder / f"{staging_name}/counted")
