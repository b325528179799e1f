"""Record-level jobs: decoding, flattening, encoding, framing and publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.codec import Codec
from wakeline.functions.descriptors import ENVELOPE_MESSAGE_INDEXES, ENVELOPE_SCHEMA_ID
from wakeline.functions.frames import CONTENT_TYPE, header_text
from wakeline.functions.times import utc_now
from wakeline.jobs.workspace import Workspace
from wakeline.maintenance.backfill import backfill_with_quarantine
from wakeline.maintenance.republishing import ORIGINAL_OFFSET_HEADER, republish
from wakeline.operators import landing
from wakeline.plans.scratch import scratch_path
from wakeline.schemas import RECORD_KEYS
from wakeline.sources.file_log import FileLog
from wakeline.sources.log import BATCH_RECORDS
from wakeline.sources.registry import (
    get_base_schema,
    get_latest_schema,
    get_registered_schemas,
)
from wakeline.sources.tables import read_table, write_table

_VALUE_HEX = "hex(record_value) AS value_hex"
_VALUE_BYTES = "octet_length(record_value) AS value_bytes"


def log_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's log position and timestamp, which the change table stores for row-level lineage."""
    return read_table(spark, data_dir, "log_records").selectExpr(
        *landing.lineage_columns()
    )


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully decode every record, including the source metadata dropped during landing, and flag corrupt values."""
    codec = Codec(get_base_schema(read_table(spark, data_dir, "schema_versions")))
    decoded_df = landing.decode_records(
        read_table(spark, data_dir, "log_records"), landing.DecodeOptions(codec)
    )
    source_exprs = [
        f"envelope.source.`{name}` AS source_{name}"
        for name in decoded_df.select("envelope.source.*").columns
    ]
    passthrough_exprs = [
        *RECORD_KEYS,
        "record_value IS NOT NULL AND envelope IS NULL AS is_corrupt",
        *source_exprs,
    ]
    return landing.flatten_envelopes(
        decoded_df,
        passthrough_exprs,
        ["op", "ts_ms", "transaction_id", "before_json", "after_json"],
    )


def stamp_write_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backfill: return the rows it would append as a single batch, all with the same write timestamp."""
    return landing.with_write_time(
        landing.land(read_table(spark, data_dir, "log_records")), utc_now()
    )


def decode_quarantine(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Ingest valid records, skip tombstones, and quarantine corrupt records unmodified for later repair.

    Returns the quarantined records. ``reason`` is ``bad_frame`` for a malformed schema registry frame and
    ``bad_payload`` for a malformed envelope. The job fails unless the ingested, skipped and quarantined counts
    add up to the log's record count.
    """
    workspace = Workspace(spark, "quarantine", path)
    records_df = read_table(spark, data_dir, "log_records")
    quarantine_df = backfill_with_quarantine(
        records_df, workspace.change_table(), "backfill", workspace / "quarantine"
    )
    return quarantine_df.selectExpr(
        *RECORD_KEYS, "log_ts", "reason", _VALUE_BYTES, _VALUE_HEX
    )


def decode_by_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record with its writer schema version, so that the row images include newer fields.

    Unframed values and unregistered schema ids fall back to the lowest version. Returns one row per record, with
    the schema id in its frame, the schema id used, its op, and its before and after images.
    """
    schemas = get_registered_schemas(read_table(spark, data_dir, "schema_versions"))
    return landing.decode_by_version(
        read_table(spark, data_dir, "log_records"), schemas
    )


def dropped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row fields that producers already send but ingestion with schema version 1 silently drops.

    Protobuf ignores unknown fields, so an outdated descriptor raises no error. Returns one row per topic, schema
    version and field, with the number of records that populate the field in the before or after image.
    """
    versions_df = read_table(spark, data_dir, "schema_versions")
    records_df = read_table(spark, data_dir, "log_records")
    return landing.count_unknown_fields(
        records_df, get_registered_schemas(versions_df), get_base_schema(versions_df)
    )


def republish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the topics from the change table using the latest schema version, and return the new log's records.

    This lets new consumers read history that is past retention. Each log position is published once, in its
    original partition and order. Offsets restart from 0 and records are keyed by customer.
    """
    codec = Codec(get_latest_schema(read_table(spark, data_dir, "schema_versions")))
    log = FileLog(spark, scratch_path(spark, "republished-log"), BATCH_RECORDS)
    republish(read_table(spark, data_dir, "landed_changes"), log, codec)
    original_offset = (
        f"bigint({header_text('headers', ORIGINAL_OFFSET_HEADER)}) AS original_offset"
    )
    return log.read().selectExpr(
        *RECORD_KEYS,
        original_offset,
        "log_ts",
        "string(record_key) AS record_key",
        _VALUE_HEX,
    )
