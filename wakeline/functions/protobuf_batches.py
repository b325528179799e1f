"""Convert between Arrow batches and protobuf messages inside Spark tasks.

Creating a Python object per field would cost several times as much as parsing, so conversion is vectorized by column.
The module is pickled by value with the tasks that use it, so executors need ``protobuf`` but not this package.
"""

import importlib
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Protobuf wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5

# Wire type and NumPy dtype of each numeric field type. All other types are length-delimited.
_NUMERIC_ENCODINGS = {
    "DOUBLE": (_FIXED64, "<f8"),
    "FLOAT": (_FIXED32, "<f4"),
    "INT32": (_VARINT, "<i4"),
    "INT64": (_VARINT, "<i8"),
    "UINT32": (_VARINT, "<u4"),
    "UINT64": (_VARINT, "<u8"),
    "SINT32": (_VARINT, "<i4"),
    "SINT64": (_VARINT, "<i8"),
    "FIXED32": (_FIXED32, "<u4"),
    "FIXED64": (_FIXED64, "<u8"),
    "SFIXED32": (_FIXED32, "<i4"),
    "SFIXED64": (_FIXED64, "<i8"),
    "BOOL": (_VARINT, "?"),
    "ENUM": (_VARINT, "<i4"),
}

# Appended after the last message so an 8-byte value can be read at any offset without a bounds check.
_PADDING_BYTES = bytes(8)


class _Spans(NamedTuple):
    """Ascending byte ranges into ``data``, one value per row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_null: np.ndarray


def import_protobuf_module(name: str):
    """Import a ``protobuf`` submodule lazily, since only jobs that encode or decode need the package."""
    try:
        return importlib.import_module(f"google.protobuf.{name}")
    except ImportError as error:
        raise ImportError(
            "encoding and decoding envelopes needs the protobuf package"
        ) from error


def build_message_class(descriptor_set: bytes, message_name: str) -> type:
    """Build the class for the named message from a compiled descriptor set."""
    factory = import_protobuf_module("message_factory")
    pool = import_protobuf_module("descriptor_pool").DescriptorPool()
    factory.GetMessages(
        import_protobuf_module("descriptor_pb2")
        .FileDescriptorSet.FromString(descriptor_set)
        .file,
        pool,
    )
    return factory.GetMessageClass(pool.FindMessageTypeByName(message_name))


def parse_batch(
    values: pa.Array, message_type: type, schema: pa.StructType, emit_defaults: bool
) -> pa.Array:
    """Decode binary values into the fields in ``schema``. Null and invalid values decode to null.

    ``protobuf`` validates each message and reserializes it in field number order without unknown fields.
    This normalized form allows a field to be extracted from all messages at once.
    """
    decode_error = import_protobuf_module("message").DecodeError

    def normalize_message(value: bytes) -> bytes | None:
        try:
            message = message_type.FromString(value)
        except decode_error:
            return None
        message.DiscardUnknownFields()
        return message.SerializePartialToString()

    normalized = [
        value and normalize_message(value)
        for value in values.to_numpy(zero_copy_only=False)
    ]
    messages = pa.array([*normalized, _PADDING_BYTES], pa.binary())
    _, offsets_buffer, data_buffer = messages.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(messages)).astype(np.int64)
    spans = _Spans(
        np.frombuffer(data_buffer, np.uint8),
        offsets[:-1],
        offsets[1:],
        np.asarray(messages.is_null())[:-1],
    )
    return _read_messages(spans, message_type.DESCRIPTOR, schema, emit_defaults)


def serialize_batch(structs: pa.StructArray, message_type: type) -> pa.Array:
    """Encode structs as protobuf messages, preserving nulls."""
    return _write_messages(structs, message_type.DESCRIPTOR)


def _read_messages(
    messages: _Spans, descriptor, schema: pa.StructType, emit_defaults: bool
) -> pa.Array:
    data = messages.data
    cursors = messages.starts.copy()
    columns = {}
    for field in sorted(descriptor.fields, key=lambda field: field.number):
        if len(columns) == schema.num_fields:
            break
        wire_type = _DELIMITED if field.is_packed else _get_field_encoding(field)[0]
        rows, starts, ends = _scan_field(
            data,
            cursors,
            messages.ends,
            _encode_tag(field, wire_type),
            wire_type,
            field.is_repeated,
        )
        if field.name not in schema.names:
            continue
        data_type = schema.field(field.name).type
        if field.is_packed:
            payload_indices, starts, ends = _scan_field(
                data, starts, ends, b"", _get_field_encoding(field)[0], repeats=True
            )
            rows = rows[payload_indices]
        if field.is_repeated:
            element_spans = _Spans(data, starts, ends, np.zeros(len(rows), bool))
            values = _read_values(
                element_spans, field, data_type.value_type, emit_defaults
            )
            column = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(cursors) + 1)), values, data_type
            )
        else:
            values = _Spans(data, cursors.copy(), cursors, np.ones(len(cursors), bool))
            values.starts[rows], values.is_null[rows] = starts, False
            column = _read_values(values, field, data_type, emit_defaults)
            if emit_defaults and not field.has_presence:
                column = column.fill_null(_get_default_value(field))
            elif pa.types.is_floating(data_type) and not field.has_presence:
                # Protobuf omits other zero values but serializes -0.0, so null it explicitly.
                column = _null_if(column, pc.equal(column, 0))
        columns[field.name] = column
    children = [columns[name] for name in schema.names]
    return pa.StructArray.from_arrays(
        children, fields=list(schema), mask=pa.array(messages.is_null)
    )


def _scan_field(
    data, cursors, limits, tag: bytes, wire_type: int, repeats: bool
) -> tuple[np.ndarray, ...]:
    """Return the message index, start offset and end offset of each value with the given tag, in order.

    Advances ``cursors`` past those values in place.
    """
    matches = []
    rows = np.arange(len(cursors))
    ends = cursors
    while not matches or repeats and len(rows):
        next_tags = _read_fixed(data, ends, "<u8") & (256 ** len(tag) - 1)
        is_match = (ends < limits) & (next_tags == int.from_bytes(tag, "little"))
        rows = rows[is_match]
        limits = limits[is_match]
        starts = ends[is_match] + len(tag)
        if wire_type == _DELIMITED:
            lengths, starts = _read_varints(data, starts)
            ends = starts + lengths.view(np.int64)
        elif wire_type == _VARINT:
            ends = _read_varints(data, starts)[1]
        else:
            ends = starts + (8 if wire_type == _FIXED64 else 4)
        cursors[rows] = ends
        matches.append((rows, starts, ends))
    return (
        tuple(np.sort(np.concatenate(arrays)) for arrays in zip(*matches))
        if repeats
        else matches[0]
    )


def _read_values(
    spans: _Spans, field, data_type: pa.DataType, emit_defaults: bool
) -> pa.Array:
    wire_type, dtype = _get_field_encoding(field)
    if field.message_type:
        return _read_messages(spans, field.message_type, data_type, emit_defaults)
    if wire_type == _DELIMITED:
        return _spans_to_array(spans).cast(data_type)
    data, starts, _, is_null = spans
    numbers = (
        _read_varints(data, starts)[0]
        if wire_type == _VARINT
        else _read_fixed(data, starts, dtype)
    )
    if field.type in (field.TYPE_SINT32, field.TYPE_SINT64):
        numbers = (numbers >> 1) ^ -(numbers & 1)
    numbers = numbers.astype(dtype)
    if field.enum_type:
        enum_names = {
            enum_value.number: enum_value.name for enum_value in field.enum_type.values
        }
        numbers = [enum_names.get(number, str(number)) for number in numbers.tolist()]
    return pa.array(numbers, mask=is_null).cast(data_type)


def _read_fixed(data: np.ndarray, offsets: np.ndarray, dtype: str) -> np.ndarray:
    """Read fixed-width values of type ``dtype`` at the given byte offsets."""
    return np.ndarray(len(data) - len(_PADDING_BYTES) + 1, dtype, data, strides=1)[
        offsets
    ]


def _read_varints(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at the given byte offsets and return their values and end offsets."""
    numbers = data[offsets].astype(np.uint64)
    ends = offsets + 1
    multibyte_indices = np.flatnonzero(numbers > 0x7F)
    if len(multibyte_indices):
        high_bits, ends[multibyte_indices] = _read_varints(
            data, ends[multibyte_indices]
        )
        numbers[multibyte_indices] = numbers[multibyte_indices] & 0x7F | high_bits << 7
    return numbers, ends


def _write_messages(structs: pa.StructArray, descriptor) -> pa.Array:
    fields = [descriptor.fields_by_name[name] for name in structs.type.names]
    segments = []
    for field, column in sorted(
        zip(fields, structs.flatten()), key=lambda pair: pair[0].number
    ):
        if field.is_repeated:
            lengths = pc.list_value_length(column).fill_null(0).to_numpy()
            elements = _concat_binary(
                _write_values(column.flatten(), field, tagged=not field.is_packed)
            )
            payloads = pc.binary_join(
                pa.ListArray.from_arrays(np.cumsum([0, *lengths]), elements), b""
            )
            segments += (
                _encode_length_delimited(
                    _null_if(payloads, pa.array(lengths == 0)), field
                )
                if field.is_packed
                else [payloads]
            )
        elif field.has_presence:
            segments += _write_values(column, field)
        else:
            segments += _write_values(
                _null_if(column, pc.equal(column, _get_default_value(field))), field
            )
    return _null_if(_concat_binary(segments), structs.is_null())


def _write_values(values: pa.Array, field, tagged: bool = True) -> list[pa.Array]:
    """Encode one field as binary segments, which are null wherever the input value is null."""
    wire_type, dtype = _get_field_encoding(field)
    if field.message_type:
        return _encode_length_delimited(
            _write_messages(values, field.message_type), field
        )
    if wire_type == _DELIMITED:
        # Spark strings may contain invalid UTF-8, which protobuf does not allow.
        values.validate(full=True)
        return _encode_length_delimited(values.cast(pa.binary()), field)
    if field.enum_type:
        enum_values = field.enum_type.values_by_name
        values = pa.array(
            [
                None if name is None else enum_values[name].number
                for name in values.to_pylist()
            ],
            pa.int32(),
        )
    typed_values = values.cast(pa.from_numpy_dtype(np.dtype(dtype)))
    numbers = typed_values.fill_null(np.zeros((), dtype).item()).to_numpy(
        zero_copy_only=False
    )
    tag = _encode_tag(field, wire_type) if tagged else b""
    if wire_type != _VARINT:
        return [
            _prepend_tag(
                tag,
                numbers.view(np.uint8).reshape(-1, numbers.itemsize),
                numbers.itemsize,
                values,
            )
        ]
    numbers = numbers.astype(np.int64)
    if field.type in (field.TYPE_SINT32, field.TYPE_SINT64):
        numbers = (numbers << 1) ^ (numbers >> 63)
    return [_prepend_tag(tag, *_encode_varints(numbers), values)]


def _encode_length_delimited(payloads: pa.Array, field) -> list[pa.Array]:
    lengths = pc.binary_length(payloads).fill_null(0).to_numpy()
    return [
        _prepend_tag(
            _encode_tag(field, _DELIMITED), *_encode_varints(lengths), payloads
        ),
        payloads,
    ]


def _encode_varints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode numbers as varints, returning a byte matrix with one row per number and the encoded sizes."""
    remaining_bits = numbers.astype(np.uint64)
    byte_columns = []
    sizes = 1
    while not byte_columns or remaining_bits.any():
        has_continuation = remaining_bits > 0x7F
        byte_columns.append(
            remaining_bits.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        )
        remaining_bits = remaining_bits >> 7
        sizes = sizes + has_continuation
    return np.column_stack(byte_columns), sizes


def _prepend_tag(
    tag: bytes, byte_matrix: np.ndarray, sizes: np.ndarray | int, values: pa.Array
) -> pa.Array:
    """Prepend the tag to the first ``sizes`` bytes of each row, applying the null mask of ``values``."""
    tagged_bytes = np.column_stack(
        [*(np.full(len(byte_matrix), byte, np.uint8) for byte in tag), byte_matrix]
    )
    starts = np.arange(len(tagged_bytes)) * tagged_bytes.shape[1]
    return _spans_to_array(
        _Spans(
            tagged_bytes.ravel(),
            starts,
            starts + len(tag) + sizes,
            np.asarray(values.is_null()),
        )
    )


def _spans_to_array(spans: _Spans) -> pa.Array:
    """Convert spans to a binary array by taking every second value from an array of alternating gaps and spans."""
    offsets = np.zeros(2 * len(spans.starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = spans.starts, spans.ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(spans.data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return with_gaps.take(pa.array(np.arange(1, len(offsets), 2), mask=spans.is_null))


def _null_if(values: pa.Array, condition: pa.BooleanArray) -> pa.Array:
    return pc.if_else(condition, None, values) if condition.true_count else values


def _concat_binary(segments: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*segments, b"", null_handling="replace")


def _get_field_encoding(field) -> tuple[int, str | None]:
    encodings = (
        encoding
        for name, encoding in _NUMERIC_ENCODINGS.items()
        if field.type == getattr(field, f"TYPE_{name}")
    )
    return next(encodings, (_DELIMITED, None))


def _encode_tag(field, wire_type: int) -> bytes:
    return _encode_varints(np.array([field.number << 3 | wire_type]))[0].tobytes()


def _get_default_value(field) -> object:
    return (
        field.enum_type.values_by_number[0].name
        if field.enum_type
        else field.default_value
    )
