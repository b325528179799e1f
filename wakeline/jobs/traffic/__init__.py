"""Jobs that analyse observed log traffic for ingestion capacity planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.traffic import (
    simulate_capped_backlog,
    find_hot_keys,
    summarise_key_placements,
    get_key_placements,
    compute_partition_skew,
)
from wakeline.sources.tables import read_table


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew within each topic and identify the key that contributes most.

    Returns one row per partition. ``skew`` is its record count divided by the topic's mean, so 1 means balanced.
    """
    return compute_partition_skew(read_table(spark, data_dir, "log_records"))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys that account for at least ``share`` of their topic's records, without counting every key.

    There are no false negatives, and keys below half that share are never returned. Key counts are approximate;
    topic totals are exact.
    """
    return find_hot_keys(read_table(spark, data_dir, "log_records"), share)


def key_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each key stays in one partition of its topic, as required for per-key ordering.

    Returns one row per topic; all metrics except ``keys`` should be 0 or null. Keys that moved once suggest added
    partitions. Interleaved keys, written to two partitions over the same period, suggest inconsistent partitioning
    across producers.
    """
    return summarise_key_placements(
        get_key_placements(read_table(spark, data_dir, "log_records"))
    )


def capped_backlog(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (50, 500, 5_000, 50_000)
) -> DataFrame:
    """Simulate the backlog after each 30-second trigger for several batch size caps.

    Use this to choose the ingestion batch size cap. Returns one row per cap and trigger with new records, showing the
    records processed, the remaining backlog, and the number of triggers needed to clear it.
    """
    return simulate_capped_backlog(read_table(spark, data_dir, "log_records"), caps)
