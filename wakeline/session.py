"""Spark session configuration and parallelism helpers.

The library works in any session: it restores any settings it changes, and no result depends on
the session time zone. The CLI uses ``build_session``.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Call-site capture costs ten JVM calls per column operation, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Reuse compiled code across micro-batches and jobs; the default cache holds only 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_STATE_PARTITIONS = 8
_SETTINGS_LOCK = threading.Lock()
_OVERRIDE_LOCK = threading.RLock()


def iceberg_settings(catalog: str, warehouse: str) -> dict[str, str]:
    """Return the settings for a Hadoop Iceberg catalog. The Iceberg runtime must be on the classpath."""
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        f"spark.sql.catalog.{catalog}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{catalog}.type": "hadoop",
        f"spark.sql.catalog.{catalog}.warehouse": warehouse,
    }


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost cannot be estimated from its input size."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS))
    )


@contextmanager
def few_state_partitions(
    spark: SparkSession, count: int | None = None
) -> Iterator[None]:
    """Use ``count`` state store partitions for streams started in this block.

    The default is the configured shuffle partition count, capped at the larger of the core count and
    ``_MIN_STATE_PARTITIONS``.

    A stream fixes its partition count from ``spark.sql.shuffle.partitions`` on first start. Adaptive execution
    cannot lower it, and every partition writes files on every trigger, regardless of state size.
    """
    with _SETTINGS_LOCK:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        max_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS, count or min(int(original_partitions), max_partitions)
        )
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each query in this block ends, instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit Arrow batches in this block to about ``max_bytes``. Both the JVM and Python hold them off-heap."""
    return _override_conf(spark, _ARROW_BATCH_BYTES, str(max_bytes))


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    with _OVERRIDE_LOCK:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, value)
        try:
            yield
        finally:
            spark.conf.set(setting, original_value)
