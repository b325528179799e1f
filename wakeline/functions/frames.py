"""SQL expressions for schema registry framing and record headers.

A framed value consists of the magic byte 0, a big-endian 4-byte schema id, a zigzag varint count, that many
zigzag varint message indexes, and then the message. No protobuf message starts with byte 0, so the first
byte distinguishes framed values from unframed ones.
"""

from collections.abc import Sequence

from wakeline.functions.sql import quoted

CONTENT_TYPE = "content-type"
PROTOBUF_CONTENT_TYPE = "application/x-protobuf"


def is_framed(value: str) -> str:
    """Check whether the value starts with the magic byte; null for null input."""
    return f"(substring({value}, 1, 1) = X'00')"


def frame_length(value: str) -> str:
    """Return the frame prefix length in bytes: 0 if unframed, null for null input or a malformed frame.

    A frame is malformed if it is truncated or its index count is negative.
    """

    def read_byte(position: str) -> str:
        return f"int(conv(hex(substring({value}, {position}, 1)), 16, 10))"

    # Every varint ends on a byte below 0x80. The first such byte terminates the count, and the frame
    # ends `count` terminators later. Frames with no index or one single-byte index skip this scan.
    varint_ends = f"filter(sequence(6, octet_length({value})), at -> substring({value}, at, 1) < X'80')"
    zigzag_count = f"aggregate(sequence(6, get(ends, 0)), 0D, (n, at) -> n + {read_byte('at')} % 128 * pow(128, at - 6))"
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN NOT {is_framed(value)} THEN 0
        WHEN substring({value}, 6, 1) = X'00' THEN 6
        WHEN octet_length({value}) < 7 THEN NULL
        WHEN substring({value}, 6, 1) = X'02' AND substring({value}, 7, 1) < X'80' THEN 7
        WHEN {read_byte("6")} % 2 = 0
        THEN transform(array({varint_ends}), ends -> get(ends, try_cast({zigzag_count} / 2 AS int)))[0]
    END"""


def frame_schema_id(value: str) -> str:
    """Extract the signed schema id. The value must have a valid frame."""
    unsigned_id = f"bigint(conv(hex(substring({value}, 2, 4)), 16, 10))"
    return f"shiftright(shiftleft({unsigned_id}, 32), 32)"


def frame_message(message: str, schema_id: int, message_indexes: Sequence[int]) -> str:
    """Prepend a frame to the message. By convention, the index list ``[0]`` is encoded as an empty list."""
    indexes = [] if list(message_indexes) == [0] else message_indexes
    frame = bytearray(b"\x00" + schema_id.to_bytes(4, "big", signed=True))
    for number in (len(indexes), *indexes):
        remaining_bits = (number << 1) ^ (number >> 63)
        while remaining_bits >= 0x80:
            frame.append(remaining_bits & 0x7F | 0x80)
            remaining_bits >>= 7
        frame.append(remaining_bits)
    return f"concat(X'{frame.hex()}', {message})"


def make_header(key: str, value: str) -> str:
    """Build a record header struct with the value encoded as UTF-8."""
    return f"named_struct('key', {quoted(key)}, 'value', binary(string({value})))"


def header_text(headers: str, key: str) -> str:
    """Return the string value of the last header that exactly matches ``key``, or null if there is none."""
    last_header = (
        f"try_element_at(filter({headers}, entry -> entry.key = {quoted(key)}), -1)"
    )
    return f"make_valid_utf8(string({last_header}.value))"
