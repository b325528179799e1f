"""Brute-force Python reference checks for jobs that have no SQL equivalent.

Each check is named after its job and takes the data folder and the job's output rows.
"""

import json
import math
import string
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta, timezone
from functools import cache

from tests.support import wire
from tests.support.compare import assert_same_rows, drop_columns
from tests.support.folders import EPOCH, to_epoch_millis, read_rows, run_sql
from wakeline.jobs.plain_sql import with_views
from wakeline.schemas import POSITION_KEYS, RECORD_KEYS, SERIES_KEYS, SOURCE_METADATA

SOURCE_COLUMNS = ("source_db", "source_schema", "source_table")


def select_columns(row, *columns):
    return {name: row[name] for name in columns}


def group_by(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def aggregate_by(rows, key_columns, measures):
    return [
        {**dict(zip(key_columns, key)), **measures(group)}
        for key, group in group_by(rows, *key_columns).items()
    ]


def non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def utc_day(timestamp):
    return timestamp and timestamp.astimezone(timezone.utc).date()


def or_default(text, default):
    return text if text and text.strip() else default


def decode_value(value, version=1):
    try:
        return (
            None
            if value is None
            else wire.decode(wire.unframe(value)[1], wire.envelope_fields(version))
        )
    except wire.CorruptMessageError:
        return None


def flatten(envelope):
    source = envelope.get("source") or {}
    ts_ms = envelope.get("ts_ms")
    try:
        event_ts = None if ts_ms is None else EPOCH + timedelta(milliseconds=ts_ms)
    except OverflowError:
        event_ts = None
    return {
        "op": envelope.get("op"),
        "transaction_id": envelope.get("transaction_id"),
        **{
            f"source_{name}": source.get(name)
            for name in ("db", "schema", "table", "scn", "commit_scn")
        },
        "ts_ms": ts_ms,
        "event_ts": event_ts,
        "before_json": wire.image_json(envelope.get("before")),
        "after_json": wire.image_json(envelope.get("after")),
    }


@cache
def decoded_log(folder):
    return [
        (record, decode_value(record["record_value"]))
        for record in read_rows(folder, "log_records")
    ]


@cache
def landings(folder):
    return [
        {
            **dict(zip(POSITION_KEYS, select_columns(record, *RECORD_KEYS).values())),
            "kafka_timestamp": record["log_ts"],
            **flatten(envelope or {}),
        }
        for record, envelope in decoded_log(folder)
    ]


def with_event_date(rows):
    return [{**row, "event_date": utc_day(row["event_ts"])} for row in rows]


def log_ends(folder):
    partitions = group_by(read_rows(folder, "log_records"), "topic", "log_partition")
    return {
        partition: max(non_null_values(records, "log_offset")) + 1
        for partition, records in partitions.items()
    }


def read_outbox(folder):
    field_to_column = {
        "before": "before_image",
        "after": "after_image",
        "source": "source_meta",
    }
    return [
        {**row, **{field: row[column] for field, column in field_to_column.items()}}
        for row in read_rows(folder, "outbox_envelopes")
    ]


def source_order(change):
    return [
        (change[name] is not None, change[name])
        for name in ("source_commit_scn", "ts_ms", *POSITION_KEYS)
    ]


def get_effective_changes(folder):
    changes = []
    for row, (_, envelope) in zip(landings(folder), decoded_log(folder)):
        before, after = (
            (envelope or {}).get(side) or {} for side in ("before", "after")
        )
        customer_id = after.get("id") or before.get("id")
        if customer_id and (row["op"] == "d" or row["after_json"]):
            changes.append(
                {**row, "customer_id": customer_id, "status": after.get("status")}
            )
    return changes


def stream_ingest(folder, rows):
    assert_same_rows(drop_columns(rows, "iceberg_written_at"), landings(folder))
    assert len(non_null_values(rows, "iceberg_written_at")) == len(rows)


def stamp_write_time(folder, rows):
    stream_ingest(folder, rows)
    assert len(set(non_null_values(rows, "iceberg_written_at"))) <= 1


def stream_resume(folder, rows):
    end_offsets = log_ends(folder)
    columns = (*POSITION_KEYS, "op", "source_commit_scn", "event_ts", "after_json")
    expected = [
        {
            **select_columns(row, *columns),
            "committed_offset": end_offsets[row["kafka_topic"], row["kafka_partition"]],
        }
        for row in landings(folder)
    ]
    assert_same_rows(rows, expected)


def stream_bounded(folder, rows):
    def compute_measures(group):
        offsets = non_null_values(group, "kafka_offset")
        return {
            "landed_rows": len(group),
            "first_offset": min(offsets),
            "last_offset": max(offsets),
            "last_event_ts": max(non_null_values(group, "event_ts"), default=None),
            "committed_offset": max(offsets) + 1,
        }

    assert_same_rows(
        drop_columns(rows, "runs"),
        aggregate_by(landings(folder), POSITION_KEYS[:2], compute_measures),
    )
    assert all(row["runs"] >= 1 for row in rows)
    assert not rows or max(non_null_values(rows, "runs")) >= 2


def stream_ingest_per_topic(folder, rows):
    def compute_measures(group):
        partitions = set(non_null_values(group, "kafka_partition"))
        return {
            "landed_rows": len(group),
            "partitions": len(partitions),
            "with_after_image": len(non_null_values(group, "after_json")),
        }

    assert_same_rows(
        rows,
        aggregate_by(
            with_event_date(landings(folder)),
            ("kafka_topic", "event_date"),
            compute_measures,
        ),
    )


def stream_progress_tracking(folder, rows):
    expected = [
        {
            "consumer_group": "lake-ingest",
            "topic": topic,
            "log_partition": partition,
            "next_offset": end_offset,
            "consumer_lag": 0,
        }
        for (topic, partition), end_offset in log_ends(folder).items()
    ]
    assert_same_rows(drop_columns(rows, "snapshots", "peak_lag"), expected)
    assert all((row["snapshots"] > 1) == (row["peak_lag"] > 0) for row in rows)
    assert not rows or max(non_null_values(rows, "snapshots")) >= 2


def stream_batch_metrics(folder, rows):
    def compute_measures(group):
        return {
            "records": len(group),
            "value_bytes": sum(map(len, non_null_values(group, "record_value"))),
            "last_backlog": 0,
        }

    totals = [
        select_columns(row, "topic", "records", "value_bytes", "last_backlog")
        for row in rows
    ]
    assert_same_rows(
        totals,
        aggregate_by(read_rows(folder, "log_records"), ["topic"], compute_measures),
    )
    for row in rows:
        assert (
            row["stream_name"] == "lake-ingest"
            and row["first_backlog"] == row["records"] - row["first_records"]
        )
        assert (row["batches"] > 1) == (row["first_backlog"] > 0)
        assert math.isclose(
            row["records_per_sec"], row["records"] / row["busy_seconds"]
        )


def republish_changes(folder, rows):
    fields = wire.envelope_fields(version=3)
    allowed_types = {
        "string": [str],
        "boolean": [bool],
        "double": [int, float],
        "int": [int],
        "bigint": [int],
    }
    int_bounds = {"int": 2**31, "bigint": 2**63}

    def matches_type(value, dtype):
        return type(value) in allowed_types.get(dtype, []) and (
            dtype not in int_bounds or -int_bounds[dtype] <= value < int_bounds[dtype]
        )

    def parse_image(text):
        return text and {
            key: value
            for key, value in json.loads(text).items()
            if matches_type(value, fields["after"].get(key))
        }

    changes = run_sql(
        folder,
        with_views("SELECT * EXCLUDE (event_ts, event_date) FROM unique_changes"),
    ).to_pylist()
    expected = []
    for (topic, partition), group in group_by(changes, *POSITION_KEYS[:2]).items():
        for offset, row in enumerate(
            sorted(group, key=lambda change: change["kafka_offset"])
        ):
            source = {
                name: row[f"source_{name}"]
                for name in SOURCE_METADATA
                if row.get(f"source_{name}") is not None
            }
            images = {
                side: parse_image(row[f"{side}_image"]) for side in ("before", "after")
            }
            expected.append(
                {
                    **dict(zip(RECORD_KEYS, (topic, partition, offset))),
                    "original_offset": row["kafka_offset"],
                    "log_ts": row["kafka_timestamp"],
                    "record_key": row["customer_id"],
                    "value_hex": wire.encode(
                        {**row, **images, "source": source or None}, fields
                    )
                    .hex()
                    .upper(),
                }
            )
    assert_same_rows(rows, expected)


def skip_empty_batch(folder, rows):
    record_count = len(landings(folder))
    earliest, latest = sorted(rows, key=lambda row: row["starting_offsets"])
    assert latest == {
        "starting_offsets": "latest",
        "log_records": record_count,
        "landed_rows": 0,
        "commits": 0,
        "snapshots": 0,
    }
    assert earliest["landed_rows"] == earliest["log_records"] == record_count
    assert earliest["commits"] >= len(log_ends(folder))
    assert bool(earliest["snapshots"]) == bool(record_count)


def stream_route_by_source(folder, rows):
    def compute_measures(group):
        return {
            "landed_rows": len(group),
            "deletes": non_null_values(group, "op").count("d"),
            "max_commit_scn": max(
                non_null_values(group, "source_commit_scn"), default=None
            ),
            "last_event_ts": max(non_null_values(group, "event_ts"), default=None),
        }

    routed_rows = [
        (
            {**row, **dict.fromkeys(SOURCE_COLUMNS)}
            if None in select_columns(row, *SOURCE_COLUMNS).values()
            else row
        )
        for row in landings(folder)
    ]
    assert_same_rows(rows, aggregate_by(routed_rows, SOURCE_COLUMNS, compute_measures))


def log_scan_capped(folder, rows):
    records = read_rows(folder, "log_records")
    assert_same_rows(
        [select_columns(row, *RECORD_KEYS) for row in rows],
        [select_columns(record, *RECORD_KEYS) for record in records],
    )
    batch_sizes = Counter(non_null_values(rows, "batch_no"))
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert all(
        batch_sizes[row["batch_no"]]
        == row["batch_rows"]
        <= row["batch_cap"]
        == math.ceil(len(records) / 4)
        for row in rows
    )
    for partition_rows in group_by(rows, "topic", "log_partition").values():
        batch_numbers = non_null_values(
            sorted(partition_rows, key=lambda row: row["log_offset"]), "batch_no"
        )
        assert batch_numbers == sorted(batch_numbers)


def stream_current_state(folder, rows):
    latest_changes = [
        max(changes, key=source_order)
        for changes in group_by(get_effective_changes(folder), "customer_id").values()
    ]
    columns = ("customer_id", "status", "source_commit_scn", "event_ts")
    assert_same_rows(
        rows,
        [
            {**select_columns(row, *columns), "image_json": row["after_json"]}
            for row in latest_changes
            if row["op"] != "d"
        ],
    )


def stream_window_counts(folder, rows):
    def compute_measures(group):
        ops = Counter(row["op"] for row in group)
        counts = {
            "creates": ops["c"] + ops["r"],
            "updates": ops["u"],
            "deletes": ops["d"],
        }
        max_delay_ms = max(
            to_epoch_millis(row["kafka_timestamp"]) - row["ts_ms"] for row in group
        )
        return {
            "changes": len(group),
            **counts,
            "others": len(group) - sum(counts.values()),
            "max_delay_ms": max_delay_ms,
        }

    windowed_rows = [
        {**row, "window_start": EPOCH + timedelta(minutes=row["ts_ms"] // 300_000 * 5)}
        for row in landings(folder)
        if row["event_ts"]
    ]
    assert_same_rows(
        rows,
        aggregate_by(windowed_rows, ("window_start", "source_table"), compute_measures),
    )


def decode_changes(folder, rows):
    expected = []
    for record, envelope in decoded_log(folder):
        source = (envelope or {}).get("source", {})
        expected.append(
            {
                **select_columns(record, *RECORD_KEYS),
                "is_corrupt": envelope is None and record["record_value"] is not None,
                **{f"source_{name}": source.get(name) for name in SOURCE_METADATA},
                **select_columns(
                    flatten(envelope or {}),
                    "op",
                    "ts_ms",
                    "transaction_id",
                    "before_json",
                    "after_json",
                ),
            }
        )
    assert_same_rows(rows, expected)


def parse_frame_schema_id(value):
    """Return the frame's schema ID, None if the value is unframed, or False if the frame is malformed."""
    try:
        return wire.unframe(value or b"")[0]
    except wire.CorruptMessageError:
        return False


def decode_quarantine(folder, rows):
    expected = [
        {
            **select_columns(record, *RECORD_KEYS, "log_ts"),
            "reason": (
                "bad_frame" if parse_frame_schema_id(value) is False else "bad_payload"
            ),
            "value_bytes": len(value),
            "value_hex": value.hex().upper(),
        }
        for record, envelope in decoded_log(folder)
        if envelope is None and (value := record["record_value"]) is not None
    ]
    assert_same_rows(rows, expected)


def decode_by_registry(folder, rows):
    registered_ids = non_null_values(read_rows(folder, "schema_versions"), "schema_id")
    expected = []
    for record in read_rows(folder, "log_records"):
        schema_id = parse_frame_schema_id(record["record_value"])
        schema_id = None if schema_id is False else schema_id
        resolved_id = schema_id if schema_id in registered_ids else min(registered_ids)
        change = select_columns(
            flatten(decode_value(record["record_value"], resolved_id) or {}),
            "op",
            "before_json",
            "after_json",
        )
        expected.append(
            {
                **select_columns(record, *RECORD_KEYS),
                "frame_schema_id": schema_id,
                "used_schema_id": resolved_id,
                **change,
            }
        )
    assert_same_rows(rows, expected)


def dropped_fields(folder, rows):
    registered_ids = non_null_values(read_rows(folder, "schema_versions"), "schema_id")
    unknown_fields = []
    for record in read_rows(folder, "log_records"):
        schema_id = parse_frame_schema_id(record["record_value"])
        envelope = (
            schema_id in registered_ids
            and decode_value(record["record_value"], schema_id)
        ) or {}
        for name in {
            *envelope.get("before", ()),
            *envelope.get("after", ()),
        } - wire.IMAGE_VERSIONS[1].keys():
            unknown_fields.append(
                {"topic": record["topic"], "schema_id": schema_id, "field_name": name}
            )
    assert_same_rows(
        rows,
        aggregate_by(
            unknown_fields,
            ("topic", "schema_id", "field_name"),
            lambda group: {"records": len(group)},
        ),
    )


def flatten_changes(folder, rows):
    assert_same_rows(
        rows,
        [
            {"envelope_id": row["envelope_id"], **flatten(row)}
            for row in read_outbox(folder)
        ],
    )


def images_to_json(folder, rows):
    assert_same_rows(
        rows,
        [
            select_columns(
                {**row, **flatten(row)}, "envelope_id", "before_json", "after_json"
            )
            for row in read_outbox(folder)
        ],
    )


def encode_changes(folder, rows):
    expected = []
    for row in read_outbox(folder):
        value = wire.encode(row)
        expected.append(
            {
                **select_columns(row, "envelope_id", "topic", "record_key"),
                "value_hex": value.hex().upper(),
                "value_bytes": len(value),
            }
        )
    assert_same_rows(rows, expected)


def pad_to_size(folder, rows):
    expected = []
    for row in read_outbox(folder):
        size, after = len(wire.encode(row)), row["after"]
        padding_length = 0 if after is None else max(1024 - size, 0)
        if padding_length:
            after = {
                **after,
                "payload_padding": (after["payload_padding"] or "")
                + (string.ascii_lowercase * 40)[:padding_length],
            }
        expected.append(
            {
                "envelope_id": row["envelope_id"],
                "bytes_before": size,
                "letters_added": padding_length,
                "payload_padding": after and after["payload_padding"],
                "bytes_after": len(wire.encode({**row, "after": after})),
            }
        )
    assert_same_rows(rows, expected)


def log_publish(folder, rows):
    deduplicated_rows = {
        row["envelope_id"]: row for row in read_outbox(folder)
    }.values()
    expected = [
        {
            **select_columns(row, "envelope_id", "topic", "record_key"),
            "value_bytes": len(wire.encode(row)),
            "content_type": "application/x-protobuf",
        }
        for row in deduplicated_rows
    ]
    assert_same_rows(drop_columns(rows, "log_partition", "log_offset"), expected)
    end_offsets = log_ends(folder)
    for (topic, partition), published in group_by(
        rows, "topic", "log_partition"
    ).items():
        is_new_topic = all(topic != existing_topic for existing_topic, _ in end_offsets)
        assert partition == 0 if is_new_topic else (topic, partition) in end_offsets
        start_offset = end_offsets.get((topic, partition), 0)
        offsets = non_null_values(
            sorted(published, key=lambda row: row["envelope_id"]), "log_offset"
        )
        assert offsets == list(range(start_offset, start_offset + len(published)))
    for (_, key), published in group_by(rows, "topic", "record_key").items():
        assert key is None or len(set(non_null_values(published, "log_partition"))) == 1


def append_changes(folder, rows):
    def compute_measures(group):
        event_times = non_null_values(group, "event_ts")
        new_row_count = sum("iceberg_written_at" not in row for row in group)
        counts = {
            "old_rows": len(group) - new_row_count,
            "new_rows": new_row_count,
            "total_rows": len(group),
        }
        return {
            **counts,
            "first_event_ts": min(event_times, default=None),
            "last_event_ts": max(event_times, default=None),
        }

    assert_same_rows(
        rows,
        aggregate_by(
            with_event_date(read_rows(folder, "landed_changes") + landings(folder)),
            ["event_date"],
            compute_measures,
        ),
    )


def merge_changes(folder, rows):
    landed_positions = set(
        group_by(read_rows(folder, "landed_changes"), *POSITION_KEYS)
    )
    existing_changes = group_by(
        run_sql(
            folder, with_views("SELECT * EXCLUDE (event_ts) FROM effective_changes")
        ).to_pylist(),
        "customer_id",
    )
    new_changes = group_by(
        [
            row
            for row in get_effective_changes(folder)
            if tuple(select_columns(row, *POSITION_KEYS).values())
            not in landed_positions
        ],
        "customer_id",
    )
    expected = []
    for customer_key in {*existing_changes, *new_changes}:
        latest_existing = max(
            existing_changes[customer_key], key=source_order, default=None
        )
        latest_change = max(
            existing_changes[customer_key] + new_changes[customer_key], key=source_order
        )
        is_live = latest_change["op"] != "d"
        was_live = latest_existing is not None and latest_existing["op"] != "d"
        action = "deleted" if not is_live else "updated" if was_live else "inserted"
        expected.append(
            {
                "customer_id": customer_key[0],
                "action": "kept" if latest_change is latest_existing else action,
                "is_live": is_live,
                "source_commit_scn": latest_change["source_commit_scn"],
                "image_json": latest_change["after_json"] if is_live else None,
                "new_changes": len(new_changes[customer_key]),
            }
        )
    assert_same_rows(rows, expected)


def expected_cyclic_records(folder):
    records = []
    for run in read_rows(folder, "load_runs"):
        threads = run["thread_count"]
        rate = run["rate_per_thread"]
        seconds = run["duration_seconds"]
        for n in range(
            1, threads * rate * seconds + 1 if min(threads, rate, seconds) > 0 else 0
        ):
            records.append(
                {
                    "run_id": run["run_id"],
                    "event_no": n,
                    "worker_no": (n - 1) % threads,
                    "topic": run["topic"],
                    "record_key": f"customer-{n}",
                    "ts_ms": to_epoch_millis(run["started_at"])
                    + (n - 1) // threads * (10**9 // rate) // 10**6,
                    "op": "u",
                    "source_commit_scn": 20_000_000 + n,
                    "customer_id": f"{n % 100_000:05d}",
                    "status": "ACTIVE" if n % 17 else "SUSPENDED",
                    "risk_score": n % 100 or None,
                }
            )
    return records


def generate_cyclic(folder, rows):
    assert_same_rows(
        drop_columns(rows, "credit_limit", "transaction_id", "value_bytes"),
        expected_cyclic_records(folder),
    )
    target_bytes = {
        run["run_id"]: run["target_bytes"] for run in read_rows(folder, "load_runs")
    }
    for row in rows:
        assert row["credit_limit"] in range(5_000, 5_500)
        assert str(uuid.UUID(row["transaction_id"], version=4)) == row["transaction_id"]
        assert row["value_bytes"] >= (
            1024 if target_bytes[row["run_id"]] is None else target_bytes[row["run_id"]]
        )
    assert len(set(non_null_values(rows, "transaction_id"))) == len(rows)


def hot_keys_approx(folder, rows):
    keyed_records = [
        record
        for record in read_rows(folder, "log_records")
        if record["record_key"] is not None
    ]
    topic_counts = Counter(non_null_values(keyed_records, "topic"))
    key_counts = Counter(
        (record["topic"], record["record_key"].hex().upper())
        for record in keyed_records
    )
    rows_by_key = {(row["topic"], row["key_hex"]): row for row in rows}
    assert len(rows_by_key) == len(rows)
    assert {
        key for key, count in key_counts.items() if count >= 0.01 * topic_counts[key[0]]
    } <= rows_by_key.keys()
    for key, row in rows_by_key.items():
        assert row["topic_records"] == topic_counts[key[0]]
        assert (
            abs(row["estimated_records"] - key_counts[key])
            <= 0.005 * row["topic_records"]
            <= key_counts[key]
        )


def latency_percentiles_approx(folder, rows):
    latencies_by_group = defaultdict(list)
    for row in read_rows(folder, "landed_changes"):
        if row["event_ts"]:
            for key in (
                (row["kafka_topic"], utc_day(row["iceberg_written_at"])),
                (row["kafka_topic"], None),
                (None, None),
            ):
                latencies_by_group[key].append(
                    to_epoch_millis(row["iceberg_written_at"])
                    - to_epoch_millis(row["event_ts"])
                )
    for row in rows:
        latencies = sorted(
            latencies_by_group.pop((row["kafka_topic"], row["write_date"]))
        )
        assert row["landed_rows"] == len(latencies)
        for percentile in (50, 95, 99):
            value = row[f"p{percentile}_ms"]
            rank = percentile / 100 * len(latencies)
            tolerance = 0.001 * len(latencies) + 1
            assert value in latencies
            assert (
                bisect_left(latencies, value) + 1 - tolerance
                <= rank
                <= bisect_right(latencies, value) + tolerance
            )
    assert not latencies_by_group


def distinct_customers_approx(folder, rows):
    query = with_views(
        "SELECT source_table, write_date, customer_id FROM landed_images WHERE customer_id IS NOT NULL"
    )
    daily_changes = dict(
        group_by(run_sql(folder, query).to_pylist(), "source_table", "write_date")
    )
    assert len(rows) == len(daily_changes)
    for row in rows:
        table, day = row["source_table"], row["write_date"]
        assert row["landed_rows"] == len(daily_changes[table, day])
        for column, window_days in (("day_customers", 1), ("week_customers", 7)):
            customer_ids = {
                change["customer_id"]
                for days_ago in range(window_days)
                for change in daily_changes.get((table, day - timedelta(days_ago)), [])
            }
            assert abs(row[column] - len(customer_ids)) <= max(
                2, 0.05 * len(customer_ids)
            )


def traffic_forecast(folder, rows):
    counts = Counter(
        (row["topic"], row["log_ts"].replace(second=0, microsecond=0))
        for row in read_rows(folder, "log_records")
    )
    minutes = sorted({minute for _, minute in counts})
    expected = [
        {
            "topic": topic,
            "minute_start": minute,
            "actual_records": counts[topic, minute],
        }
        for topic in {topic for topic, _ in counts}
        for minute in minutes[len(minutes) * 3 // 4 :]
    ]
    assert_same_rows(drop_columns(rows, "predicted_records"), expected)
    assert all(0 <= row["predicted_records"] < math.inf for row in rows)


def read_main_samples(folder, column):
    samples = [
        row
        for row in read_rows(folder, "group_samples")
        if row["scrape_job"] == "kafka-exporter" and row[column] is not None
    ]
    return [
        duplicates[0]
        for duplicates in group_by(samples, *SERIES_KEYS, "sample_ts").values()
    ]


def lag_breach_model(folder, rows):
    samples = read_main_samples(folder, "consumer_lag")
    sample_times = sorted(set(non_null_values(samples, "sample_ts")))
    test_times = set(sample_times[len(sample_times) * 3 // 4 :])
    expected = []
    for series in group_by(
        [row for row in samples if row["sample_ts"] in test_times], *SERIES_KEYS
    ).values():
        for row in series:
            future_lags = [
                sample["consumer_lag"]
                for sample in series
                if 0 < (sample["sample_ts"] - row["sample_ts"]).total_seconds() <= 300
            ]
            if future_lags and row["consumer_lag"] <= 10:
                expected.append(
                    {
                        **select_columns(row, *SERIES_KEYS, "sample_ts"),
                        "breached": max(future_lags) > 10,
                    }
                )
    assert_same_rows(drop_columns(rows, "score"), expected)
    assert all(0 <= row["score"] <= 1 for row in rows)


def lag_anomaly_model(folder, rows):
    def compute_measures(group):
        lags = non_null_values(group, "consumer_lag")
        return {"mean_lag": sum(lags) / len(lags) if lags else None}

    samples = [
        {
            **row,
            "period_start": EPOCH
            + timedelta(minutes=to_epoch_millis(row["sample_ts"]) // 300_000 * 5),
        }
        for row in read_main_samples(folder, "committed_offset")
    ]
    period_keys = (*SERIES_KEYS, "period_start")
    assert_same_rows(
        [select_columns(row, *period_keys, "mean_lag") for row in rows],
        aggregate_by(samples, period_keys, compute_measures),
    )
    assert all(row["is_unusual"] == (row["cause"] is not None) for row in rows)
    training_rows = [row for row in rows if row["is_training"]]
    assert sum(non_null_values(training_rows, "is_unusual")) <= 0.011 * len(
        training_rows
    )
