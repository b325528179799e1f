"""Convert log records to change table rows. Landing is stateless, so it supports both batch and streaming."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.codec import Codec
from wakeline.functions.descriptors import MessageSchema
from wakeline.functions.frames import frame_length, frame_schema_id, is_framed
from wakeline.functions.sql import comma_separated, named_columns, quoted
from wakeline.functions.times import event_time, timestamp_literal
from wakeline.schemas import CHANGE, RECORD_KEYS

# Maps change table columns to their source columns in the log record.
LINEAGE_MAPPING = {
    "kafka_topic": "topic",
    "kafka_partition": "log_partition",
    "kafka_offset": "log_offset",
    "kafka_timestamp": "log_ts",
}

# Maps change table columns to (envelope field path, SQL expression template).
_ENVELOPE_MAPPING = {
    "op": ("op", "{}"),
    "transaction_id": ("transaction_id", "{}"),
    "source_db": ("source.db", "{}"),
    "source_schema": ("source.schema", "{}"),
    "source_table": ("source.table", "{}"),
    "source_scn": ("source.scn", "{}"),
    "source_commit_scn": ("source.commit_scn", "{}"),
    "ts_ms": ("ts_ms", "{}"),
    "event_ts": ("ts_ms", event_time("{0}")),
    "before_json": ("before", "to_json({}, map('ignoreNullFields', 'true'))"),
    "after_json": ("after", "to_json({}, map('ignoreNullFields', 'true'))"),
}
ENVELOPE_COLUMNS = tuple(_ENVELOPE_MAPPING)

_PAYLOAD_EXPR = f"substring(record_value, {frame_length('record_value')} + 1)"
_MESSAGE_BY_FRAMING = {
    "auto": _PAYLOAD_EXPR,
    "plain": "record_value",
    "registry": f"CASE WHEN {is_framed('record_value')} THEN {_PAYLOAD_EXPR} END",
}
FRAMINGS = tuple(_MESSAGE_BY_FRAMING)


@dataclass(frozen=True)
class DecodeOptions:
    """Options for decoding record values.

    Attributes:
        framing: ``plain``, ``registry``, or ``auto`` for a log that contains both.
        strict: Fail on a corrupt value instead of returning a null envelope.
    """

    codec: Codec = field(default_factory=Codec)
    framing: str = "auto"
    strict: bool = False

    def __post_init__(self) -> None:
        if self.framing not in FRAMINGS:
            raise ValueError(
                f"framing must be one of {comma_separated(FRAMINGS)}, not {self.framing}"
            )


def decode_records(
    records: DataFrame,
    decode_options: DecodeOptions | None = None,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Add a decoded ``envelope`` struct, optionally pruned to ``paths``. Null or corrupt values decode to null."""
    decode_options = decode_options or DecodeOptions()
    envelope = decode_options.codec.decode(
        F.expr(_MESSAGE_BY_FRAMING[decode_options.framing]), paths
    )
    decoded = records.withColumn("envelope", envelope)
    if not decode_options.strict:
        return decoded
    error_message_expr = f"format_string('corrupt value in %s, partition %d, at offset %d', {comma_separated(RECORD_KEYS)})"
    return decoded.filter(
        f"assert_true(envelope IS NOT NULL OR record_value IS NULL, {error_message_expr}) IS NULL"
    )


def get_envelope_paths(columns: Sequence[str] = ENVELOPE_COLUMNS) -> list[str]:
    """Return the envelope field paths needed to build the given change table columns."""
    return [_ENVELOPE_MAPPING[name][0] for name in columns]


def flatten_envelopes(
    decoded: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[str] = ENVELOPE_COLUMNS,
) -> DataFrame:
    """Select ``passthrough_columns`` and flatten the ``envelope`` struct into change table columns."""
    return decoded.selectExpr(
        *passthrough_columns,
        *(f"{_envelope_column_expr('envelope', name)} AS {name}" for name in columns),
    )


def lineage_columns() -> list[str]:
    """Return expressions that alias a record's position and log timestamp to their change table names."""
    return [f"{source} AS {name}" for name, source in LINEAGE_MAPPING.items()]


def land(
    records: DataFrame,
    decode_options: DecodeOptions | None = None,
    columns: Sequence[str] = ENVELOPE_COLUMNS,
) -> DataFrame:
    """Convert each record to a change row without a write time, decoding only the fields needed for ``columns``."""
    return flatten_envelopes(
        decode_records(records, decode_options, get_envelope_paths(columns)),
        lineage_columns(),
        columns,
    )


def with_write_time(changes: DataFrame, written_at: datetime) -> DataFrame:
    """Add the same write timestamp to every row in a batch and order the columns to match the table schema."""
    written_at_expr = f"{timestamp_literal(written_at)} AS iceberg_written_at"
    return changes.selectExpr(
        *(written_at_expr if name == "iceberg_written_at" else name for name in CHANGE)
    )


def land_valid_records(
    records: DataFrame, decode_options: DecodeOptions | None = None
) -> DataFrame:
    """Convert records to change rows like ``land``, dropping tombstones and corrupt records."""
    decoded = decode_records(records, decode_options, get_envelope_paths())
    return flatten_envelopes(decoded.filter("envelope IS NOT NULL"), lineage_columns())


def find_corrupt_records(
    records: DataFrame, decode_options: DecodeOptions | None = None
) -> DataFrame:
    """Return the original records that fail to decode, with a ``reason`` of bad_frame or bad_payload.

    Values are validated but only ``op`` is extracted, which is much cheaper than landing them.
    """
    decoded = decode_records(
        records.filter("record_value IS NOT NULL"),
        decode_options,
        get_envelope_paths(["op"]),
    )
    reason_expr = f"if({frame_length('record_value')} IS NULL, 'bad_frame', 'bad_payload') AS reason"
    return decoded.filter("envelope IS NULL").selectExpr(*records.columns, reason_expr)


def decode_by_version(
    records: DataFrame, schemas: Mapping[int, MessageSchema]
) -> DataFrame:
    """Decode each record with the schema version in its frame, falling back to the lowest version.

    Images are output as JSON, so a version that adds a row field needs no code or table changes. All
    versions are decoded in a single pass, with each decoder applied only to its own records.
    """
    resolved_id_expr = f"if(frame_schema_id IN ({comma_separated(map(str, schemas))}), frame_schema_id, {min(schemas)}L)"
    versioned = (
        records.selectExpr(
            *RECORD_KEYS,
            "record_value",
            f"{frame_length('record_value')} AS frame_bytes",
        )
        .selectExpr(
            *RECORD_KEYS,
            "substring(record_value, frame_bytes + 1) AS message",
            f"CASE WHEN frame_bytes > 0 THEN {frame_schema_id('record_value')} END AS frame_schema_id",
        )
        .selectExpr("*", f"{resolved_id_expr} AS used_schema_id")
    )
    columns = ("op", "before_json", "after_json")
    envelopes = {
        f"envelope_{index}": Codec(schema).decode(
            F.expr(f"CASE WHEN used_schema_id = {schema_id} THEN message END"),
            get_envelope_paths(columns),
        )
        for index, (schema_id, schema) in enumerate(schemas.items())
    }
    flattened_columns = [
        f"coalesce({comma_separated(_envelope_column_expr(envelope, name) for envelope in envelopes)}) AS {name}"
        for name in columns
    ]
    return versioned.withColumns(envelopes).selectExpr(
        *RECORD_KEYS, "frame_schema_id", "used_schema_id", *flattened_columns
    )


def count_unknown_fields(
    records: DataFrame,
    schemas: Mapping[int, MessageSchema],
    reader_schema: MessageSchema,
) -> DataFrame:
    """Count the records containing each row field missing from ``reader_schema``, per topic and schema version."""
    known_fields = comma_separated(
        map(quoted, reader_schema.struct_type(["after"])["after"].dataType.names)
    )
    other_schema_ids = [
        schema_id for schema_id, schema in schemas.items() if schema != reader_schema
    ]
    writer_schema_id_expr = f"CASE WHEN {frame_length('record_value')} > 0 THEN {frame_schema_id('record_value')} END"
    field_name_exprs = (
        f"json_object_keys(coalesce({image}, '{{}}'))"
        for image in ("before_json", "after_json")
    )
    return (
        decode_by_version(
            records.filter(F.expr(writer_schema_id_expr).isin(other_schema_ids)),
            schemas,
        )
        .selectExpr(
            "*",
            f"explode(array_except(array_union({comma_separated(field_name_exprs)}), array({known_fields}))) AS field_name",
        )
        .groupBy("topic", *named_columns(schema_id="used_schema_id"), "field_name")
        .agg(*named_columns(records="count(*)"))
    )


def _envelope_column_expr(envelope: str, column: str) -> str:
    path, template = _ENVELOPE_MAPPING[column]
    return template.format(f"{envelope}.{path}")
