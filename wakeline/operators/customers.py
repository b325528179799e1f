"""Derive current state, point-in-time snapshots and history of the customer table from change events."""

import string
from datetime import datetime

from pyspark.sql import DataFrame

from wakeline.functions.images import with_customer, with_image, with_image_fields
from wakeline.functions.sql import digest, is_blank, comma_separated, named_columns
from wakeline.functions.times import timestamp_literal, utc_date
from wakeline.operators.changes import (
    IS_DELETE,
    SOURCE_ORDER,
    effective_changes,
    deduplicate_by_position,
)
from wakeline.operators.landing import (
    DecodeOptions,
    decode_records,
    get_envelope_paths,
    flatten_envelopes,
    lineage_columns,
)
from wakeline.plans.components import group_connected_nodes
from wakeline.plans.groups import first_per_group, with_group_totals
from wakeline.plans.ordered import RunningAggregate, assign_range_chunks
from wakeline.plans.scratch import materialize
from wakeline.schemas import CHANGE, POSITION_KEYS

# Schema of a customer's state after a change. Deleted customers are kept as tombstones with no image,
# so that an older, late-arriving change cannot reinsert them.
STATE_FIELDS = {
    "customer_id": "string",
    **{name: CHANGE[name] for name in SOURCE_ORDER},
    "event_ts": "timestamp",
    "is_live": "boolean",
    "image_json": "string",
}

_STATE_COLUMNS = (
    "customer_id",
    *SOURCE_ORDER,
    "event_ts",
    f"NOT {IS_DELETE} AS is_live",
    f"CASE WHEN NOT {IS_DELETE} THEN after_json END AS image_json",
)
_ROW_KEYS = (*POSITION_KEYS, "iceberg_written_at")
_NEWEST_FIRST = [f"{name} DESC" for name in SOURCE_ORDER]
_VERSION_EXPR = f"struct({comma_separated(SOURCE_ORDER)})"


def states_from_table(landed: DataFrame) -> DataFrame:
    """Return the customer state (``STATE_FIELDS``) after each effective change in the change table."""
    return effective_changes(landed).selectExpr(*_STATE_COLUMNS)


def states_from_log(
    records: DataFrame, decode_options: DecodeOptions | None = None
) -> DataFrame:
    """Return the customer state after each effective change in a table or stream of log records."""
    columns = ("op", "source_commit_scn", "ts_ms", "event_ts", "after_json")
    decoded = decode_records(
        records, decode_options, ["before.id", *get_envelope_paths(columns)]
    )
    customer_id_expr = "coalesce(envelope.after.id, envelope.before.id)"
    effective_records = decoded.filter(
        f"{customer_id_expr} IS NOT NULL AND (envelope.op = 'd' OR envelope.after IS NOT NULL)"
    )
    changes = flatten_envelopes(
        effective_records,
        [*lineage_columns(), f"{customer_id_expr} AS customer_id"],
        columns,
    )
    return changes.selectExpr(*_STATE_COLUMNS)


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest row for each customer by source order, regardless of arrival time."""
    return first_per_group(states, ["customer_id"], _NEWEST_FIRST)


def get_latest_states_with_count(states: DataFrame) -> DataFrame:
    """Return the latest state for each customer by source order, with their change count in ``changes``."""
    latest_state_expr = (
        f"max_by(struct({comma_separated(STATE_FIELDS)}), {_VERSION_EXPR})"
    )
    return (
        states.groupBy("customer_id")
        .agg(*named_columns(newest=latest_state_expr, changes="count(*)"))
        .select("newest.*", "changes")
    )


def compute_daily_net_changes(landed: DataFrame) -> DataFrame:
    """Return one row per customer and write date where the end-of-day state differs from the previous day's."""
    states = effective_changes(landed).selectExpr(
        *_STATE_COLUMNS, f"{utc_date('iceberg_written_at')} AS write_date"
    )
    # Reduce to one row per customer and day so that hot keys do not skew the window.
    daily_states = first_per_group(states, ["customer_id", "write_date"], _NEWEST_FIRST)
    running_window = "OVER (PARTITION BY customer_id ORDER BY write_date)"
    return (
        daily_states.selectExpr(
            "write_date",
            "customer_id",
            f"max(struct({_VERSION_EXPR} AS version, image_json)) {running_window} AS new",
        )
        .selectExpr(
            "*",
            f"lag(new.image_json) {running_window} AS old_json",
            "new.image_json AS new_json",
        )
        .filter("NOT old_json <=> new_json")
        .selectExpr(
            "write_date",
            "customer_id",
            "CASE WHEN old_json IS NULL THEN 'insert' WHEN new_json IS NULL THEN 'delete' ELSE 'update' END AS action",
            "old_json",
            "new_json",
            "new.version.source_commit_scn",
        )
    )


def live_customers(states: DataFrame) -> DataFrame:
    """Return non-deleted customers with their main image fields. Expects one state per customer."""
    return with_image(
        states.filter("is_live"),
        "image",
        "image_json",
        ["status", "email", "credit_limit"],
    ).selectExpr(
        "customer_id", "image.*", "source_commit_scn", "event_ts", "image_json"
    )


def classify_merge_outcomes(
    before: DataFrame, after: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Classify each customer's outcome from the table before and after merging ``get_latest_states_with_count`` rows."""
    previous_states = before.selectExpr(
        "customer_id", f"{_VERSION_EXPR} AS old_version", "is_live AS was_live"
    )
    action_expr = f"""CASE
        WHEN {_VERSION_EXPR} = old_version THEN 'kept'
        WHEN NOT is_live THEN 'deleted'
        WHEN was_live THEN 'updated'
        ELSE 'inserted'
    END"""
    return (
        after.join(previous_states, "customer_id", "left")
        .join(incoming.select("customer_id", "changes"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            f"{action_expr} AS action",
            "is_live",
            "source_commit_scn",
            "image_json",
            "coalesce(changes, 0) AS new_changes",
        )
    )


def get_customers_as_of(landed: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of customers by event time, including late-arriving changes."""
    prior_changes = effective_changes(landed).filter(
        f"event_ts < {timestamp_literal(as_of)}"
    )
    return (
        newest_states(prior_changes)
        .filter("NOT is_delete")
        .selectExpr(
            "customer_id",
            "source_commit_scn",
            "event_ts",
            "after_json AS image_json",
            f"iceberg_written_at >= {timestamp_literal(as_of)} AS landed_later",
        )
    )


def build_scd2_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a validity range for each customer version.

    Redelivered changes and no-op updates do not create a version. Versions are computed from content hashes;
    the images make up most of the data, so they are joined back only at the end.
    """
    hashed = landed.selectExpr(
        "*", f"CASE WHEN NOT {IS_DELETE} THEN {digest('after_json')} END AS content"
    )
    projected = effective_changes(hashed).selectExpr(
        "customer_id", *SOURCE_ORDER, "event_ts", "is_delete", "content"
    )
    changes, source_ordering = assign_range_chunks(
        projected, ["customer_id"], SOURCE_ORDER
    )
    with_previous = source_ordering.scan(
        changes, earlier=source_ordering.previous("content")
    )
    versions = source_ordering.scan(
        with_previous.filter("earlier IS NULL OR NOT content <=> earlier.content"),
        version_no=RunningAggregate("sum", "int(NOT is_delete)"),
        later=source_ordering.following("event_ts", "is_delete"),
    )
    return (
        versions.filter("NOT is_delete")
        .join(
            deduplicate_by_position(landed).select(*POSITION_KEYS, "after_json"),
            list(POSITION_KEYS),
        )
        .selectExpr(
            "customer_id",
            "version_no",
            "source_commit_scn AS from_scn",
            "later.source_commit_scn AS to_scn",
            "event_ts AS valid_from",
            "later.event_ts AS valid_to",
            "CASE later.is_delete WHEN true THEN 'delete' WHEN false THEN 'change' END AS ended_by",
            "after_json AS image_json",
        )
    )


def compute_daily_totals(landed: DataFrame) -> DataFrame:
    """Compute end-of-day customer and credit totals by status and write date, restated and as known at the time.

    Customers are pre-aggregated by date interval to avoid a row per customer per day. Interval totals are
    only added, never subtracted, because subtracting large amounts would introduce floating-point error.
    """
    measures = ("customers", "credit_total", "known_customers")
    # Intervals with the same start overlap. A running sum, longest first, turns them into adjacent intervals.
    longest_first_window = (
        "OVER (PARTITION BY status, since ORDER BY until DESC NULLS FIRST)"
    )
    adjacent_intervals = _aggregate_status_intervals(landed).selectExpr(
        "status",
        f"coalesce(lead(until) {longest_first_window}, since) AS first_day",
        "until",
        *(f"sum({name}) {longest_first_window} AS {name}" for name in measures),
    )
    write_dates = landed.selectExpr(
        f"collect_set({utc_date('iceberg_written_at')})"
    ).scalar()
    interval_dates_expr = (
        "filter(calendar, day -> day >= first_day AND coalesce(day < until, true))"
    )
    return (
        adjacent_intervals.withColumn("calendar", write_dates)
        .selectExpr("*", f"explode({interval_dates_expr}) AS state_date")
        .groupBy("state_date", "status")
        .agg(*named_columns(**{name: f"sum({name})" for name in measures}))
    )


def get_changed_fields(landed: DataFrame) -> DataFrame:
    """Return one row per field changed by an update, with its old and new values as strings."""
    parsed = landed
    for output_col, json_col in (("old", "before_json"), ("new", "after_json")):
        parsed = with_image_fields(
            parsed, output_col, f"CASE WHEN op = 'u' THEN {json_col} END"
        )
    value_pairs_expr = "map_zip_with(old, new, (field, old_value, new_value) -> struct(old_value, new_value))"
    diff_expr = f"map_filter({value_pairs_expr}, (field, pair) -> NOT pair.old_value <=> pair.new_value) AS differences"
    return (
        deduplicate_by_position(
            with_customer(parsed).selectExpr(
                *POSITION_KEYS, "iceberg_written_at", "customer_id", diff_expr
            )
        )
        .selectExpr(
            *POSITION_KEYS, "customer_id", "explode(differences) AS (field_name, pair)"
        )
        .selectExpr(*POSITION_KEYS, "field_name", "customer_id", "pair.*")
    )


def find_rows_for_customers(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the position and write time of rows whose before or after image matches a given ``customer_id``."""
    images = landed.selectExpr(
        *_ROW_KEYS, "explode(array(before_json, after_json)) AS text"
    )
    row_customer_ids = with_image(images, "image", "text").selectExpr(
        *_ROW_KEYS, "image.id AS customer_id"
    )
    return (
        row_customer_ids.join(customers, "customer_id", "semi")
        .select(*_ROW_KEYS)
        .distinct()
    )


def erase_images(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """Null out both images and set ``is_erased`` on rows where either image belongs to a given customer.

    Customers are matched using only ids, so the full rows are joined just once, on a key without skew.
    """
    erased_keys = materialize(
        find_rows_for_customers(landed, customers), "erased"
    ).selectExpr("*", "true AS found")
    columns = (
        f"if(found, NULL, {name}) AS {name}" if name.endswith("_json") else name
        for name in CHANGE
    )
    return landed.join(erased_keys, list(_ROW_KEYS), "left").selectExpr(
        *columns, "found IS NOT NULL AS is_erased"
    )


def cluster_identities(landed: DataFrame) -> DataFrame:
    """Group customer ids into connected components linked by shared emails or tax ids, past or present."""
    images = landed.selectExpr("explode(array(before_json, after_json)) AS text")
    normalized_email_expr = f"translate(trim(image.email), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    # Matching only needs equality, so hash the values to keep PII out of scratch storage.
    hashed_columns = (
        f"CASE WHEN NOT {is_blank(value)} THEN {digest(value)} END AS {name}"
        for name, value in {
            "email": normalized_email_expr,
            "tax_id": "image.tax_id",
        }.items()
    )
    identifiers = materialize(
        with_image(images, "image", "text", ["id", "email", "tax_id"])
        .selectExpr("image.id AS customer_id", *hashed_columns)
        .filter("customer_id IS NOT NULL")
        .distinct(),
        "contacts",
    )
    edges = identifiers.selectExpr(
        "customer_id", "stack(2, 'email', email, 'tax_id', tax_id) AS (kind, value)"
    )
    components = group_connected_nodes(
        edges.filter("value IS NOT NULL"), "customer_id", ["kind", "value"]
    )
    cluster_members = (
        identifiers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
        .selectExpr("customer_id", "coalesce(component, customer_id) AS cluster_id")
    )
    return with_group_totals(cluster_members, ["cluster_id"], cluster_size="count(*)")


def _aggregate_status_intervals(landed: DataFrame) -> DataFrame:
    """Aggregate customer totals by status and date interval ``[since, until)``.

    In restated totals (``in_hindsight``), a change applies from its event date; otherwise it applies from
    the later of its event and write dates. Only the last change per customer and day is kept, so hot keys
    do not skew the window.
    """
    known_date_expr = utc_date("greatest(event_ts, iceberg_written_at)")
    customer_window = "OVER (PARTITION BY customer_id, in_hindsight ORDER BY since)"
    aggregations = named_columns(
        customers="count_if(in_hindsight)",
        credit_total="sum(if(in_hindsight, coalesce(state.credit_limit, 0D), 0D))",
        known_customers="count_if(NOT in_hindsight)",
    )
    return (
        effective_changes(landed, ["status", "credit_limit"])
        .filter("event_ts IS NOT NULL")
        .selectExpr(
            "customer_id",
            f"struct({_VERSION_EXPR}, is_delete, after.status, after.credit_limit) AS change",
            f"stack(2, true, {utc_date('event_ts')}, false, {known_date_expr}) AS (in_hindsight, since)",
        )
        .groupBy("customer_id", "in_hindsight", "since")
        .agg(*named_columns(change="max(change)"))
        .selectExpr(
            "in_hindsight",
            "since",
            f"lead(since) {customer_window} AS until",
            f"max(change) {customer_window} AS state",
        )
        .filter("NOT state.is_delete")
        .groupBy(*named_columns(status="state.status"), "since", "until")
        .agg(*aggregations)
    )
