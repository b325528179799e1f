"""Rebuild a log from the change table for consumers that need history beyond the retention period."""

from pyspark.sql import DataFrame

from wakeline.functions.codec import Codec
from wakeline.functions.frames import make_header
from wakeline.functions.images import with_image
from wakeline.functions.sql import struct
from wakeline.maintenance.reconciliation import reconcile
from wakeline.operators.changes import deduplicate_by_position
from wakeline.operators.wire import PROTOBUF_HEADER, encode_envelopes
from wakeline.plans.ordered import ChunkedOrdering, RunningAggregate, integer_chunk_expr
from wakeline.schemas import CHANGE, LOG_RECORD, POSITION_KEYS
from wakeline.sources.file_log import FileLog

ORIGINAL_OFFSET_HEADER = "original-offset"


def republish(landed: DataFrame, log: FileLog, codec: Codec) -> None:
    """Write deduplicated changes to an empty log from offset 0, preserving topic, partition and order.

    Each record is keyed by customer id and carries its original offset in a header. Image fields that are missing from
    the codec's schema or have the wrong type are dropped. Raises ``ReconciliationError`` if the log's record count
    differs from the number of distinct positions.
    """
    offset_ordering = ChunkedOrdering(
        POSITION_KEYS[:2], ["kafka_offset"], integer_chunk_expr("kafka_offset")
    )
    changes = offset_ordering.scan(
        deduplicate_by_position(landed),
        log_offset=RunningAggregate("sum", "1", inclusive=False),
    )
    records = _with_envelope(changes, codec).selectExpr(
        "kafka_topic AS topic",
        "kafka_partition AS log_partition",
        "log_offset",
        "kafka_timestamp AS log_ts",
        "0 AS timestamp_type",
        "binary(coalesce(after.id, before.id)) AS record_key",
        "envelope",
        f"array({PROTOBUF_HEADER}, {make_header(ORIGINAL_OFFSET_HEADER, 'kafka_offset')}) AS headers",
    )
    log.restore(encode_envelopes(records, codec).select(*LOG_RECORD), "republished")
    reconcile(
        "published positions",
        landed.select(*POSITION_KEYS).distinct().count(),
        log.read().count(),
    )


def _with_envelope(changes: DataFrame, codec: Codec) -> DataFrame:
    envelope_schema = codec.schema.struct_type()
    for image_name in ("before", "after"):
        field_types = {
            field.name: field.dataType.simpleString()
            for field in envelope_schema[image_name].dataType
        }
        changes = with_image(
            changes, image_name, f"{image_name}_json", list(field_types), field_types
        )
    source_columns = {
        name.removeprefix("source_"): name
        for name in CHANGE
        if name.startswith("source_")
    }
    source_exprs = {
        field.name: source_columns.get(
            field.name, f"CAST(NULL AS {field.dataType.simpleString()})"
        )
        for field in envelope_schema["source"].dataType
    }
    has_source = " OR ".join(f"{name} IS NOT NULL" for name in source_columns.values())
    envelope_exprs = {
        **{name: name for name in envelope_schema.names},
        "source": f"CASE WHEN {has_source} THEN {struct(source_exprs)} END",
    }
    return changes.selectExpr("*", f"{struct(envelope_exprs)} AS envelope")
