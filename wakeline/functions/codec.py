"""Protobuf encoding and decoding of columns in batch and streaming DataFrames."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.protobuf.functions import from_protobuf, to_protobuf

from wakeline.functions.descriptors import MessageSchema, envelope_schema
from wakeline.functions.protobuf_batches import (
    build_message_class,
    parse_batch,
    serialize_batch,
)

NATIVE_CONFIG_KEY = "spark.wakeline.protobuf.native"


def native_by_default() -> bool:
    """Return whether ``NATIVE_CONFIG_KEY`` enables the JVM codec in the active session."""
    with suppress(PySparkRuntimeError):
        return (
            SparkSession.active().conf.get(NATIVE_CONFIG_KEY, "false").lower() == "true"
        )
    return False


@dataclass(frozen=True)
class Codec:
    """Converts between binary Protobuf messages and Spark structs.

    Attributes:
        schema: The Protobuf message schema.
        native: Use Spark's ``spark-protobuf`` package, which runs in the JVM but must be on the
            classpath. Otherwise, process Arrow batches with the Python ``protobuf`` package. Defaults
            to the session's ``spark.wakeline.protobuf.native``, so one setting applies to every job.
        emit_defaults: Decode absent scalars to ``""``, 0 and false instead of null.
    """

    schema: MessageSchema = field(default_factory=envelope_schema)
    native: bool = field(default_factory=native_by_default)
    emit_defaults: bool = False

    def decode(
        self, message_col: Column | str, field_paths: Sequence[str] | None = None
    ) -> Column:
        """Decode a binary column into a struct, returning null for null or invalid messages.

        The optimizer cannot prune fields inside a decoder, so callers pass the dotted ``field_paths``
        they need. The entire message is validated regardless of which fields are selected.
        """
        descriptor_set = self.schema.descriptor_set
        message_name = self.schema.message_name
        emit_defaults = self.emit_defaults
        if self.native:
            options = {
                "mode": "PERMISSIVE",
                "emit.default.values": str(emit_defaults).lower(),
            }
            return from_protobuf(
                message_col,
                message_name,
                options=options,
                binaryDescriptorSet=descriptor_set,
            )

        spark_type = self.schema.struct_type(field_paths)
        arrow_type = to_arrow_type(spark_type)

        def decode_protobuf(values: pa.Array) -> pa.Array:
            return parse_batch(
                values,
                build_message_class(descriptor_set, message_name),
                arrow_type,
                emit_defaults,
            )

        # The UDF is deterministic. It is marked nondeterministic only to stop the optimizer from inlining
        # it into every filter on its result, which would decode each message several times.
        return F.arrow_udf(decode_protobuf, spark_type).asNondeterministic()(
            message_col
        )

    def encode(self, struct_col: Column | str) -> Column:
        """Encode a struct as an unframed message, omitting nulls and default values but keeping empty structs."""
        descriptor_set = self.schema.descriptor_set
        message_name = self.schema.message_name
        if self.native:
            return to_protobuf(
                struct_col, message_name, binaryDescriptorSet=descriptor_set
            )

        def encode_protobuf(structs: pa.Array) -> pa.Array:
            return serialize_batch(
                structs, build_message_class(descriptor_set, message_name)
            )

        return F.arrow_udf(encode_protobuf, BinaryType())(struct_col)
