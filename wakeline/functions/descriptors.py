"""Protobuf message schemas and their corresponding Spark types."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from wakeline.functions.protobuf_batches import (
    build_message_class,
    import_protobuf_module,
)
from wakeline.schemas import ROW_IMAGE, SOURCE_METADATA

ENVELOPE_MESSAGE_NAME = "cdc.v1.Envelope"

# The built-in envelope's schema registry ID (its version) and its message index within the .proto file.
ENVELOPE_SCHEMA_ID = 1
ENVELOPE_MESSAGE_INDEXES = (2,)


@dataclass(frozen=True)
class MessageSchema:
    """A compiled descriptor set and the fully qualified name of one of its messages."""

    descriptor_set: bytes
    message_name: str

    def struct_type(self, field_paths: Sequence[str] | None = None) -> StructType:
        """Return the message's Spark schema, pruned to the dotted ``field_paths`` if given."""
        return _struct_type(
            build_message_class(self.descriptor_set, self.message_name).DESCRIPTOR,
            field_paths,
        )


@cache
def envelope_schema() -> MessageSchema:
    """Build version 1 of the change envelope schema, the default when no descriptor set is provided."""
    descriptor_pb2 = import_protobuf_module("descriptor_pb2")
    descriptor_set = descriptor_pb2.FileDescriptorSet()
    proto_file = descriptor_set.file.add(
        name="envelope.proto", package="cdc.v1", syntax="proto3"
    )
    envelope = {
        "before": "RowImage",
        "after": "RowImage",
        "source": "SourceMetadata",
        "op": "string",
        "ts_ms": "bigint",
        "transaction_id": "string",
    }
    scalar_types = {
        "string": "STRING",
        "bigint": "INT64",
        "int": "INT32",
        "double": "DOUBLE",
        "boolean": "BOOL",
    }
    for name, fields in {
        "SourceMetadata": SOURCE_METADATA,
        "RowImage": ROW_IMAGE,
        "Envelope": envelope,
    }.items():
        message = proto_file.message_type.add(name=name)
        for number, (field_name, dtype) in enumerate(fields.items(), start=1):
            field = message.field.add(
                name=field_name,
                number=number,
                label="LABEL_OPTIONAL",
                type=f"TYPE_{scalar_types.get(dtype, 'MESSAGE')}",
            )
            if dtype not in scalar_types:
                field.type_name = f".{proto_file.package}.{dtype}"
    return MessageSchema(descriptor_set.SerializeToString(), ENVELOPE_MESSAGE_NAME)


def _struct_type(descriptor, field_paths: Sequence[str] | None) -> StructType:
    projection: dict[str, list[str]] = {}
    for path in field_paths or descriptor.fields_by_name:
        name, _, subpath = path.partition(".")
        if name not in descriptor.fields_by_name:
            raise ValueError(f"{descriptor.full_name} has no field {name}")
        projection.setdefault(name, []).append(subpath)
    schema = StructType()
    for field in descriptor.fields:
        if field.type == field.TYPE_GROUP:
            raise ValueError(
                f"{field.full_name} is a group; only the native codec reads those"
            )
        if field.name in projection:
            element_type = _element_type(
                field, projection[field.name] if all(projection[field.name]) else None
            )
            schema.add(
                field.name,
                ArrayType(element_type) if field.is_repeated else element_type,
            )
    return schema


def _element_type(field, field_paths: Sequence[str] | None) -> DataType:
    if field.message_type:
        if field.message_type.GetOptions().map_entry:
            raise ValueError(
                f"{field.full_name} is a map; only the native codec reads those"
            )
        return _struct_type(field.message_type, field_paths)
    if field.type == field.TYPE_BYTES:
        return BinaryType()
    return {
        field.CPPTYPE_STRING: StringType(),
        field.CPPTYPE_ENUM: StringType(),
        field.CPPTYPE_BOOL: BooleanType(),
        field.CPPTYPE_INT32: IntegerType(),
        field.CPPTYPE_UINT32: LongType(),
        field.CPPTYPE_INT64: LongType(),
        field.CPPTYPE_UINT64: DecimalType(20, 0),
        field.CPPTYPE_FLOAT: FloatType(),
        field.CPPTYPE_DOUBLE: DoubleType(),
    }[field.cpp_type]
