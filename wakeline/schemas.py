"""Schemas and key columns for the library's messages and tables."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Render ``{name: type}`` as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def to_struct_type(fields: Mapping[str, str]) -> str:
    """Render ``{name: type}`` as a Spark struct type."""
    return f"struct<{to_ddl(fields)}>"


# Key columns for a log partition, a log record, a consumer group's partition, and an ingested record.
PARTITION = ("topic", "log_partition")
RECORD_KEYS = (*PARTITION, "log_offset")
SERIES_KEYS = ("consumer_group", *PARTITION)
POSITION_KEYS = ("kafka_topic", "kafka_partition", "kafka_offset")

# Messages nested in a change envelope. Order matters: wire field numbers follow it, starting at 1.
SOURCE_METADATA = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "snapshot": "string",
    "db": "string",
    "schema": "string",
    "table": "string",
    "tx_id": "string",
    "scn": "string",
    "commit_scn": "bigint",
}
ROW_IMAGE = {
    "id": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "status": "string",
    "credit_limit": "double",
    "city": "string",
    "country": "string",
    "source_system": "string",
    "payload_padding": "string",
    "phone_number": "string",
    "middle_name": "string",
    "date_of_birth": "string",
    "loyalty_tier": "string",
    "account_number": "string",
    "postal_code": "string",
    "state": "string",
    "street_address": "string",
    "company": "string",
    "department": "string",
    "job_title": "string",
    "preferred_language": "string",
    "marketing_opt_in": "boolean",
    "risk_score": "int",
    "last_login_ts_ms": "bigint",
    "updated_by": "string",
    "segment": "string",
    "tax_id": "string",
    "external_reference": "string",
    "notes": "string",
}

LOG_RECORD = {
    "topic": "string",
    "log_partition": "int",
    "log_offset": "bigint",
    "log_ts": "timestamp",
    "timestamp_type": "int",
    "record_key": "binary",
    "record_value": "binary",
    "headers": "array<struct<key string, value binary>>",
}

CHANGE = {
    "kafka_topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "op": "string",
    "transaction_id": "string",
    "source_db": "string",
    "source_schema": "string",
    "source_table": "string",
    "source_scn": "string",
    "source_commit_scn": "bigint",
    "ts_ms": "bigint",
    "event_ts": "timestamp",
    "iceberg_written_at": "timestamp",
    "before_json": "string",
    "after_json": "string",
}

SCHEMA_VERSION = {
    "schema_id": "bigint",
    "message_name": "string",
    "descriptor_set": "binary",
    "registered_at": "timestamp",
}

OFFSET_COMMIT = {
    "commit_seq": "bigint",
    "consumer_group": "string",
    "topic": "string",
    "log_partition": "int",
    "next_offset": "bigint",
    "committed_at": "timestamp",
}

OFFSET_SNAPSHOT = {
    "file_name": "string",
    "consumer_group": "string",
    "offsets_json": "string",
    "commit_result_json": "string",
    "committed_at": "string",
}

TOPIC_SAMPLE = {
    "sample_ts": "timestamp",
    "scrape_job": "string",
    "topic": "string",
    "log_partition": "int",
    "end_offset": "bigint",
}

GROUP_SAMPLE = {
    "sample_ts": "timestamp",
    "scrape_job": "string",
    "consumer_group": "string",
    "topic": "string",
    "log_partition": "int",
    "committed_offset": "bigint",
    "consumer_lag": "bigint",
}

HOURLY_LAG = {
    "consumer_group": "string",
    "topic": "string",
    "log_partition": "int",
    "hour_start": "timestamp",
    "samples": "bigint",
    "min_lag": "bigint",
    "max_lag": "bigint",
    "mean_lag": "double",
    "p95_lag": "bigint",
    "last_lag": "bigint",
    "last_committed_offset": "bigint",
}

OUTBOX_ENVELOPE = {
    "envelope_id": "bigint",
    "topic": "string",
    "record_key": "string",
    "before_image": to_struct_type(ROW_IMAGE),
    "after_image": to_struct_type(ROW_IMAGE),
    "source_meta": to_struct_type(SOURCE_METADATA),
    "op": "string",
    "ts_ms": "bigint",
    "transaction_id": "string",
}

LOAD_SOURCE = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "source_timestamp_ms": "bigint",
    "snapshot": "string",
    "db": "string",
    "schema": "string",
    "table": "string",
    "transaction_prefix": "string",
    "scn_prefix": "string",
}

LOAD_WORKER = {
    "name": "string",
    "topic": "string",
    "messages_per_second": "int",
    "key_prefix": "string",
}

LOAD_JOB = {
    "job_id": "bigint",
    "submitted_at": "timestamp",
    "job_name": "string",
    "bootstrap_servers": "string",
    "schema_registry_url": "string",
    "duration_seconds": "bigint",
    "source_config": to_struct_type(LOAD_SOURCE),
    "workers": f"array<{to_struct_type(LOAD_WORKER)}>",
}

LOAD_RUN = {
    "run_id": "bigint",
    "started_at": "timestamp",
    "topic": "string",
    "thread_count": "int",
    "rate_per_thread": "int",
    "duration_seconds": "int",
    "target_bytes": "int",
    "source_db": "string",
    "source_schema": "string",
    "source_table": "string",
}

SEND_ATTEMPT = {
    "attempt_id": "bigint",
    "run_id": "bigint",
    "worker_no": "int",
    "attempted_at": "timestamp",
    "answered_at": "timestamp",
    "error_text": "string",
}

# Schemas of the Parquet tables in a data directory, keyed by table name.
TABLES = {
    "log_records": LOG_RECORD,
    "schema_versions": SCHEMA_VERSION,
    "offset_commits": OFFSET_COMMIT,
    "landed_changes": CHANGE,
    "offset_snapshots": OFFSET_SNAPSHOT,
    "topic_samples": TOPIC_SAMPLE,
    "group_samples": GROUP_SAMPLE,
    "outbox_envelopes": OUTBOX_ENVELOPE,
    "load_jobs": LOAD_JOB,
    "load_runs": LOAD_RUN,
    "send_attempts": SEND_ATTEMPT,
}
