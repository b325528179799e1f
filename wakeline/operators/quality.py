"""Data quality checks on landed changes: rule violations, duplicates, missing or out-of-order changes, schema drift."""

from pyspark.sql import DataFrame

from wakeline.functions.images import with_customer, with_image, with_image_fields
from wakeline.functions.sql import digest, comma_separated, named_columns, quoted
from wakeline.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from wakeline.operators.changes import (
    SOURCE_ORDER,
    effective_changes,
    deduplicate_by_position,
)
from wakeline.operators.landing import ENVELOPE_COLUMNS
from wakeline.plans.groups import join_totals
from wakeline.plans.ordered import RunningAggregate, assign_range_chunks
from wakeline.schemas import POSITION_KEYS, ROW_IMAGE

# Each condition is true when a change violates the rule. `before` and `after` are the parsed row images.
RULES = {
    "unknown_op": "op IS NULL OR op NOT IN ('c', 'r', 'u', 'd')",
    "no_event_time": "event_ts IS NULL",
    "future_event": f"{micros_between('kafka_timestamp', 'event_ts')} > {MINUTE * MICROS_PER_SECOND}",
    "ancient_event": "event_ts < TIMESTAMP'2000-01-01 00:00:00Z'",
    "no_source": "source_db IS NULL OR source_schema IS NULL OR source_table IS NULL",
    "no_commit_scn": "source_commit_scn IS NULL",
    "no_before": "op IN ('u', 'd') AND before IS NULL",
    "no_after": "op IN ('c', 'r', 'u') AND after IS NULL",
    "no_id": "before IS NOT NULL AND before.id IS NULL OR after IS NOT NULL AND after.id IS NULL",
    "id_changed": "before.id != after.id",
}


def with_rule_violations(landed: DataFrame) -> DataFrame:
    """Deduplicate changes by Kafka position and list the rules each one violates in ``broken_rules``."""
    parsed = with_image(
        with_image(landed, "before", "before_json"), "after", "after_json"
    )
    violation_exprs = comma_separated(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in RULES.items()
    )
    return deduplicate_by_position(
        parsed.selectExpr(
            "* EXCEPT (before, after)",
            f"array_compact(array({violation_exprs})) AS broken_rules",
        )
    )


def find_duplicate_changes(landed: DataFrame) -> DataFrame:
    """Find duplicate changes that landed at different offsets, each with the position of the earliest occurrence."""
    content_hash = digest(
        f"to_json(struct(kafka_topic, {comma_separated(name for name in ENVELOPE_COLUMNS if name != 'event_ts')}))"
    )
    has_image = "before_json IS NOT NULL OR after_json IS NOT NULL"
    changes = (
        deduplicate_by_position(
            landed.selectExpr(
                "*", f"{content_hash} AS content", f"{has_image} AS has_image"
            )
        )
        .filter("has_image")
        .selectExpr(
            "kafka_topic",
            "content",
            "struct(kafka_timestamp, kafka_partition, kafka_offset) AS sent",
        )
    )
    duplicate_groups = (
        changes.groupBy("content")
        .agg(*named_columns(original="min(sent)", copies="count(*)"))
        .filter("copies > 1")
    )
    return (
        join_totals(changes, duplicate_groups, ["content"])
        .filter("sent != original")
        .selectExpr(
            "kafka_topic",
            "sent.kafka_partition",
            "sent.kafka_offset",
            "original.kafka_partition AS original_partition",
            "original.kafka_offset AS original_offset",
            "copies",
        )
    )


def find_continuity_breaks(landed: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the customer's previous change, which suggests a missing change."""
    comparison_columns = ("op", "before_image", "after_image")
    hashed = landed.selectExpr(
        "*",
        f"{digest('before_json')} AS before_image",
        f"{digest('after_json')} AS after_image",
    )
    changes, source_ordering = assign_range_chunks(
        effective_changes(hashed).selectExpr(
            "customer_id", *SOURCE_ORDER, *comparison_columns
        ),
        ["customer_id"],
        SOURCE_ORDER,
    )
    is_redelivery = " AND ".join(
        f"{name} <=> earlier.{name}" for name in ("ts_ms", *comparison_columns)
    )
    break_kind_expr = f"""CASE
        WHEN earlier IS NULL OR {is_redelivery} THEN NULL
        WHEN earlier.op = 'd' THEN if(op IN ('u', 'd'), 'after_delete', NULL)
        WHEN op = 'c' THEN 'created_twice'
        WHEN op IN ('u', 'd') AND before_image != earlier.after_image THEN 'image_differs'
    END"""
    return (
        source_ordering.scan(
            changes, earlier=source_ordering.previous(*comparison_columns)
        )
        .selectExpr(
            *POSITION_KEYS,
            "customer_id",
            f"{break_kind_expr} AS kind",
            "source_commit_scn",
            "earlier.source_commit_scn AS previous_commit_scn",
        )
        .filter("kind IS NOT NULL")
    )


def find_out_of_order_changes(landed: DataFrame) -> DataFrame:
    """Find changes that arrived after a change to the same customer with a higher commit SCN."""
    arrival_columns = ("iceberg_written_at", *POSITION_KEYS)
    valid_changes = deduplicate_by_position(with_customer(landed)).filter(
        "customer_id IS NOT NULL AND source_commit_scn IS NOT NULL"
    )
    changes, arrival_ordering = assign_range_chunks(
        valid_changes.selectExpr("customer_id", *arrival_columns, "source_commit_scn"),
        ["customer_id"],
        arrival_columns,
    )
    with_running_max = arrival_ordering.scan(
        changes,
        newest_seen_scn=RunningAggregate("max", "source_commit_scn", inclusive=False),
        previous_batch=RunningAggregate("max", "iceberg_written_at", inclusive=False),
    )
    # At a customer's first change in a batch, the running maximum SCN covers exactly the earlier batches.
    prior_batches_max_scn = RunningAggregate(
        "max", "CASE WHEN previous_batch < iceberg_written_at THEN newest_seen_scn END"
    )
    return (
        arrival_ordering.scan(
            with_running_max, newest_before_batch=prior_batches_max_scn
        )
        .filter("source_commit_scn < newest_seen_scn")
        .selectExpr(
            *POSITION_KEYS,
            "customer_id",
            "source_commit_scn",
            "newest_seen_scn",
            "coalesce(source_commit_scn < newest_before_batch, false) AS crosses_batches",
        )
    )


def profile_field_drift(landed: DataFrame) -> DataFrame:
    """Profile after-image fields per source table: fill rate, distinct values, and first and last write time."""
    # Append a null sentinel entry to every image, so the null field's count is the table's total image count.
    entries_expr = "array_append(filter(map_entries(fields), field -> field.value IS NOT NULL), NULL)"
    field_stats = (
        with_image_fields(deduplicate_by_position(landed), "fields", "after_json")
        .selectExpr(
            "source_table",
            "iceberg_written_at",
            f"inline({entries_expr}) AS (field_name, value)",
        )
        .groupBy("source_table", "field_name", "value")
        .agg(
            *named_columns(
                uses="count(*)",
                earliest="min(iceberg_written_at)",
                latest="max(iceberg_written_at)",
            )
        )
        .groupBy("source_table", "field_name")
        .agg(
            *named_columns(
                images="sum(uses)",
                distinct_values="count(*)",
                first_written_at="min(earliest)",
                last_written_at="max(latest)",
            )
        )
    )
    return field_stats.selectExpr(
        "source_table",
        "field_name",
        "images",
        "images / max(images) OVER (PARTITION BY source_table) AS fill_share",
        "distinct_values",
        "first_written_at",
        "last_written_at",
        f"field_name IN ({comma_separated(map(quoted, ROW_IMAGE))}) AS in_base_schema",
    ).filter("field_name IS NOT NULL")
