"""Jobs that run data quality checks on ingested changes."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import quality
from wakeline.plans.scratch import scratch_path
from wakeline.schemas import POSITION_KEYS
from wakeline.sources.tables import read_table, write_table


def validate_changes(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write valid and quarantined changes to separate partitions, and return the rule violations.

    Returns one row per change and violated rule. The rules in ``operators.quality.RULES`` require a known op, a
    plausible event time, complete source metadata, and the row images and ids expected for the op.
    """
    validated_df = quality.with_rule_violations(
        read_table(spark, data_dir, "landed_changes")
    )
    classified_df = validated_df.selectExpr(
        "*", "if(size(broken_rules) = 0, 'sound', 'quarantined') AS verdict"
    )
    output_df = write_table(
        classified_df,
        path or scratch_path(spark, "validated"),
        partition_by=["verdict"],
    )
    return output_df.filter("verdict = 'quarantined'").selectExpr(
        *POSITION_KEYS, "explode(broken_rules) AS rule_name"
    )


def producer_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that a producer sent more than once and that were ingested at different offsets.

    Returns one row per duplicate, referencing the original (the earliest logged). Batch replays repeat the same
    offsets, so they are not reported as producer duplicates.
    """
    return quality.find_duplicate_changes(read_table(spark, data_dir, "landed_changes"))


def image_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible data loss by finding changes that are inconsistent with the customer's previous state.

    ``kind`` is ``after_delete`` for an update or delete of a deleted customer, ``created_twice`` for a create of an
    existing customer, and ``image_differs`` when the before image does not match the previous after image. Producer
    resends are not reported.
    """
    return quality.find_continuity_breaks(read_table(spark, data_dir, "landed_changes"))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes ingested after a newer change to the same customer, which would corrupt an arrival-order merge.

    Each row includes the highest commit number that arrived before it. ``crosses_batches`` flags cases that sorting
    within a batch would not fix.
    """
    return quality.find_out_of_order_changes(
        read_table(spark, data_dir, "landed_changes")
    )


def image_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift in each source table's row images, including when each field appeared or disappeared.

    Returns one row per source table and after-image field, with how often it is populated and its cardinality.
    ``in_base_schema`` is false for fields missing from the first schema version.
    """
    return quality.profile_field_drift(read_table(spark, data_dir, "landed_changes"))
