"""A slow, independent reference implementation of the envelope wire format, used to verify the library's codec."""

import json
import struct
from decimal import Decimal

from wakeline.schemas import ROW_IMAGE, SOURCE_METADATA

IMAGE_VERSIONS = {
    1: ROW_IMAGE,
    2: {**ROW_IMAGE, "sales_region": "string"},
    3: {**ROW_IMAGE, "sales_region": "string", "credit_days": "int"},
}
_VARINT, _FIXED64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED32 = range(6)


class CorruptMessageError(ValueError):
    """Raised when the bytes do not conform to the wire format."""


def envelope_fields(version=1):
    image_fields = IMAGE_VERSIONS[version]
    scalar_fields = {"op": "string", "ts_ms": "bigint", "transaction_id": "string"}
    return {
        "before": image_fields,
        "after": image_fields,
        "source": SOURCE_METADATA,
        **scalar_fields,
    }


def varint(number):
    number %= 1 << 64
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + varint(number >> 7)
    )


def encode(message, fields=None):
    parts = []
    for field_number, (name, field_type) in enumerate(
        (fields or envelope_fields()).items(), start=1
    ):
        value = message.get(name)
        if value is None or not (value or isinstance(field_type, dict)):
            continue
        if _wire_type(field_type) == _DELIMITED:
            payload = (
                value.encode() if field_type == "string" else encode(value, field_type)
            )
            payload = varint(len(payload)) + payload
        else:
            payload = (
                struct.pack("<d", value)
                if field_type == "double"
                else varint(int(value))
            )
        parts.append(varint(field_number << 3 | _wire_type(field_type)) + payload)
    return b"".join(parts)


def frame(message, schema_id=1, indexes=(2,)):
    return (
        struct.pack(">bi", 0, schema_id)
        + b"".join(varint(2 * n) for n in (len(indexes), *indexes))
        + message
    )


def unframe(value):
    """Return the schema ID (None if the value is unframed) and the message bytes."""
    if value[:1] != b"\x00":
        return None, value
    reader = _Reader(value)
    schema_id = struct.unpack(">bi", reader.take(5))[1]
    zigzag_count = reader.varint()
    if zigzag_count % 2:
        raise CorruptMessageError("negative index count")
    for _ in range(zigzag_count // 2):
        reader.varint()
    return schema_id, value[reader.at :]


def decode(data, fields=None):
    """Decode a message into a dict in field order, omitting scalars with default values."""
    fields = fields or envelope_fields()
    fields_by_number = dict(enumerate(fields.items(), start=1))
    reader, values = _Reader(data), {}
    while reader.at < len(data):
        field_number, wire_type, raw = reader.field()
        if wire_type == _GROUP_END:
            raise CorruptMessageError("stray end of group")
        name, field_type = fields_by_number.get(field_number, (None, None))
        if name is None or wire_type != _wire_type(field_type):
            continue
        if isinstance(field_type, dict):
            decode(raw, field_type)
            values[name] = values.get(name, b"") + raw
        else:
            values[name] = _decode_scalar(raw, field_type)
    return {
        name: (
            decode(values[name], field_type)
            if isinstance(field_type, dict)
            else values[name]
        )
        for name, field_type in fields.items()
        if name in values and (values[name] or isinstance(field_type, dict))
    }


def image_json(image):
    if image is None:
        return None
    return (
        "{"
        + ",".join(
            f'"{name}":{_json(value)}'
            for name, value in image.items()
            if value is not None
        )
        + "}"
    )


def _json(value):
    if not isinstance(value, float) or value == 0 or 1e-3 <= abs(value) < 1e7:
        return json.dumps(value, ensure_ascii=False)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def _wire_type(field_type):
    if isinstance(field_type, dict) or field_type == "string":
        return _DELIMITED
    return _FIXED64 if field_type == "double" else _VARINT


def _decode_scalar(raw, field_type):
    if field_type == "string":
        try:
            return raw.decode()
        except UnicodeDecodeError as error:
            raise CorruptMessageError("text is not UTF-8") from error
    if field_type == "double":
        return struct.unpack("<d", raw)[0]
    if field_type == "boolean":
        return raw != 0
    sign_bit = 1 << (31 if field_type == "int" else 63)
    return (raw + sign_bit) % (2 * sign_bit) - sign_bit


class _Reader:
    def __init__(self, data):
        self.data, self.at = data, 0

    def take(self, length):
        if self.at + length > len(self.data):
            raise CorruptMessageError("cut short")
        self.at += length
        return self.data[self.at - length : self.at]

    def varint(self):
        number = 0
        for shift in range(0, 70, 7):
            byte = self.take(1)[0]
            number |= (byte & 0x7F) << shift
            if byte < 0x80:
                return number
        raise CorruptMessageError("varint too long")

    def field(self):
        field_number, wire_type = divmod(self.varint(), 8)
        if not 0 < field_number < 1 << 29 or wire_type > _FIXED32:
            raise CorruptMessageError("illegal tag")
        if wire_type == _GROUP_START:
            while (nested_field := self.field())[1] != _GROUP_END:
                pass
            if nested_field[0] != field_number:
                raise CorruptMessageError("unmatched end of group")
        if wire_type == _VARINT:
            return field_number, wire_type, self.varint()
        length = (
            self.varint()
            if wire_type == _DELIMITED
            else {_FIXED64: 8, _FIXED32: 4}.get(wire_type, 0)
        )
        return field_number, wire_type, self.take(length)
