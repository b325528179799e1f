"""The protobuf codec and registry frames. All broken values are made up for the tests."""

import pyarrow as pa
import pytest
from google.protobuf import descriptor_pb2, text_format
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.pandas.types import to_arrow_type

from tests.support import wire
from tests.support.awkward import CORRUPT_VALUES
from tests.support.builders import column, create_df, record
from tests.support.compare import collect_rows
from wakeline.functions.codec import Codec
from wakeline.functions.descriptors import MessageSchema, envelope_schema
from wakeline.functions.frames import frame_length, frame_schema_id, frame_message
from wakeline.functions.protobuf_batches import (
    build_message_class,
    parse_batch,
    serialize_batch,
)
from wakeline.operators.landing import DecodeOptions, land
from wakeline.sources.registry import get_base_schema, schema_from_file
from wakeline.sources.tables import read_table

ENVELOPE = build_message_class(
    envelope_schema().descriptor_set, envelope_schema().message_name
)
ENVELOPE_TYPE = to_arrow_type(envelope_schema().struct_type())

SCALARS = {
    "string": st.text(max_size=200),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "int": st.integers(-(2**31), 2**31 - 1),
    "double": st.floats(allow_nan=False),
    "boolean": st.booleans(),
}

ORDER_FILE = """
    name: "order.proto" package: "shop" syntax: "proto3"
    enum_type { name: "Stage" value { name: "NEW" number: 0 } value { name: "PAID" number: 1 } }
    message_type { name: "Line" field { name: "sku" number: 1 type: TYPE_BYTES } }
    message_type {
        name: "Order"
        field { name: "stage" number: 1 type: TYPE_ENUM type_name: ".shop.Stage" }
        field { name: "lines" number: 2 type: TYPE_MESSAGE type_name: ".shop.Line" label: LABEL_REPEATED }
        field { name: "deltas" number: 3 type: TYPE_SINT32 label: LABEL_REPEATED }
        field { name: "weight" number: 4 type: TYPE_FLOAT }
        field { name: "items" number: 5 type: TYPE_UINT32 }
    }
"""

HOLDER_FILE = """
    name: "holder.proto" syntax: "proto3"
    message_type {
        name: "Holder"
        field { name: "single" number: 70000 type: TYPE_KIND }
        field { name: "packed" number: 2 type: TYPE_KIND label: LABEL_REPEATED }
        field { name: "loose" number: 16 type: TYPE_KIND label: LABEL_REPEATED options { packed: false } }
        field { name: "chosen" number: 1 type: TYPE_KIND oneof_index: 0 }
        oneof_decl { name: "choice" }
    }
"""
FIELD_VALUES = {
    **dict.fromkeys(["INT32", "SINT32", "SFIXED32"], SCALARS["int"]),
    **dict.fromkeys(["INT64", "SINT64", "SFIXED64"], SCALARS["bigint"]),
    **dict.fromkeys(["UINT32", "FIXED32"], st.integers(0, 2**32 - 1)),
    **dict.fromkeys(["UINT64", "FIXED64"], st.integers(0, 2**64 - 1)),
    # Adding zero avoids -0.0, which this codec omits like any other zero.
    "DOUBLE": st.floats(allow_nan=False).map(lambda x: x + 0.0),
    "FLOAT": st.floats(allow_nan=False, width=32).map(lambda x: x + 0.0),
    "BOOL": st.booleans(),
    "STRING": SCALARS["string"],
    "BYTES": st.binary(max_size=200),
}


def messages(fields):
    strategies = {
        name: messages(dtype) if isinstance(dtype, dict) else SCALARS[dtype]
        for name, dtype in fields.items()
    }
    return st.fixed_dictionaries({}, optional=strategies)


def without_nulls(message):
    if not isinstance(message, dict):
        return message
    return {
        name: without_nulls(value)
        for name, value in message.items()
        if value is not None
    }


def parse(value):
    return without_nulls(
        parse_batch(
            pa.array([None, value], pa.binary()), ENVELOPE, ENVELOPE_TYPE, False
        )[1].as_py()
    )


def decode_changes(spark, hex_values, options=None):
    records = [
        record(offset, None if value is None else bytes.fromhex(value))
        for offset, value in enumerate(hex_values)
    ]
    rows = collect_rows(land(create_df(spark, "log_records", records), options))
    return [
        (row["op"], row["ts_ms"], row["before_json"], row["after_json"]) for row in rows
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(messages(wire.envelope_fields()))
def test_envelope_encoding_and_decoding_match_wire_format(envelope):
    encoded = serialize_batch(
        pa.array([envelope, None], ENVELOPE_TYPE), ENVELOPE
    ).to_pylist()
    assert encoded == [wire.encode(envelope), None]
    assert parse(encoded[0]) == wire.decode(encoded[0])


@settings(deadline=None, database=None, derandomize=True)
@given(messages(wire.envelope_fields()), st.integers(0, 400))
def test_truncated_value_is_corrupt_unless_at_field_boundary(envelope, length):
    value = wire.encode(envelope)[:length]
    try:
        expected = wire.decode(value)
    except wire.CorruptMessageError:
        expected = None
    assert parse(value) == expected


def test_decodes_known_byte_vectors(spark):
    vectors = {
        "12030A013722017528E807": ("u", 1000, None, '{"id":"7"}'),
        "1206B80101C00105": (
            None,
            None,
            None,
            '{"marketing_opt_in":true,"risk_score":5}',
        ),
        "1200": (None, None, None, "{}"),
        "2201757801": ("u", None, None, None),
        "220175220164": ("d", None, None, None),
        "12050A01": (None, None, None, None),
        "00000000010204220175": ("u", None, None, None),
    }
    assert decode_changes(spark, vectors) == list(vectors.values())


@pytest.mark.parametrize(
    ("framing", "ops"),
    [("auto", ["c", "u"]), ("plain", ["c", None]), ("registry", [None, "u"])],
)
def test_framing_mode_controls_which_values_are_decoded(spark, framing, ops):
    assert [
        row[0]
        for row in decode_changes(
            spark, ["220163", "00000000010204220175"], DecodeOptions(framing=framing)
        )
    ] == ops


def test_rejects_unknown_framing():
    with pytest.raises(ValueError, match="framing must be one of"):
        DecodeOptions(framing="avro")


def test_strict_decoding_allows_tombstones_and_reports_corrupt_record_location(spark):
    assert (
        len(decode_changes(spark, [None, "", "220175"], DecodeOptions(strict=True)))
        == 3
    )
    with pytest.raises(
        PySparkException, match="corrupt value in main, partition 0, at offset 5"
    ):
        land(
            create_df(spark, "log_records", [record(5, b"\x12\x05")]),
            DecodeOptions(strict=True),
        ).collect()


def test_emit_defaults_includes_zero_values(spark):
    op, ts_ms, before, after = decode_changes(
        spark, ["1200"], DecodeOptions(Codec(emit_defaults=True))
    )[0]
    assert (op, ts_ms, before) == ("", 0, None)
    assert '"credit_limit":0.0' in after and '"marketing_opt_in":false' in after


def test_custom_message_type_round_trips(spark, tmp_path):
    file_proto = text_format.Parse(ORDER_FILE, descriptor_pb2.FileDescriptorProto())
    (tmp_path / "order.pb").write_bytes(
        descriptor_pb2.FileDescriptorSet(file=[file_proto]).SerializeToString()
    )
    codec = Codec(schema_from_file(spark, str(tmp_path / "order.pb"), "shop.Order"))
    orders = [
        {
            "stage": "PAID",
            "lines": [{"sku": b"\xff"}, {"sku": None}],
            "deltas": [-1, 0],
            "weight": 0.5,
            "items": 2**31,
        },
        {"stage": None, "lines": [], "deltas": [], "weight": None, "items": None},
        None,
    ]
    df = create_df(
        spark,
        f"sent {codec.schema.struct_type().simpleString()}",
        [(order,) for order in orders],
    )
    assert (
        column(
            df.withColumn("received", codec.decode(codec.encode("sent"))), "received"
        )
        == orders
    )


@pytest.mark.parametrize("kind", FIELD_VALUES)
@settings(deadline=None, database=None, derandomize=True, max_examples=30)
@given(st.data())
def test_all_field_types_match_protobuf_encoding_and_round_trip(kind, data):
    file_proto = text_format.Parse(
        HOLDER_FILE.replace("KIND", kind), descriptor_pb2.FileDescriptorProto()
    )
    schema = MessageSchema(
        descriptor_pb2.FileDescriptorSet(file=[file_proto]).SerializeToString(),
        "Holder",
    )
    holder_cls = build_message_class(schema.descriptor_set, "Holder")
    arrow_type = to_arrow_type(schema.struct_type())
    scalar = FIELD_VALUES[kind]
    repeated = st.lists(FIELD_VALUES[kind], max_size=4)
    fields = {
        "single": scalar,
        "packed": repeated,
        "loose": repeated,
        "chosen": st.none() | scalar,
    }
    rows = data.draw(st.lists(st.none() | st.fixed_dictionaries(fields), max_size=5))

    encoded = serialize_batch(pa.array([None, *rows], arrow_type).slice(1), holder_cls)
    assert encoded.to_pylist() == [
        row and holder_cls(**row).SerializeToString() for row in rows
    ]
    assert (
        parse_batch(encoded, holder_cls, arrow_type, emit_defaults=True).to_pylist()
        == rows
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=50)
@given(st.lists(st.lists(messages(wire.envelope_fields()), max_size=2), max_size=4))
def test_messages_in_a_batch_are_parsed_independently(envelope_groups):
    values = [b"".join(map(wire.encode, envelopes)) for envelopes in envelope_groups]
    values[1:1] = CORRUPT_VALUES
    parsed_batch = parse_batch(
        pa.array(values, pa.binary()), ENVELOPE, ENVELOPE_TYPE, False
    )
    assert list(map(without_nulls, parsed_batch.to_pylist())) == list(
        map(parse, values)
    )


def test_encoding_rejects_invalid_utf8():
    envelopes = pa.StructArray.from_arrays(
        [pa.array([b"\xff"]).view(pa.string())], ["op"]
    )
    with pytest.raises(pa.ArrowInvalid, match="UTF8"):
        serialize_batch(envelopes, ENVELOPE)


def test_schema_is_pruned_to_requested_fields():
    pruned = envelope_schema().struct_type(
        ["op", "after.id", "source.table", "source.db"]
    )
    assert (
        pruned.simpleString()
        == "struct<after:struct<id:string>,source:struct<db:string,table:string>,op:string>"
    )
    with pytest.raises(ValueError, match="has no field colour"):
        envelope_schema().struct_type(["after.colour"])
    with pytest.raises(KeyError):
        MessageSchema(envelope_schema().descriptor_set, "cdc.v1.Missing").struct_type()


def test_builtin_envelope_schema_matches_first_registered_version(spark, folders):
    registered_schema = get_base_schema(
        read_table(spark, folders["sample"], "schema_versions")
    )
    assert registered_schema.struct_type() == envelope_schema().struct_type()


@pytest.mark.parametrize(
    ("schema_id", "indexes"),
    [(1, [2]), (-7, [300, 0, 1]), (2**31 - 1, [5] * 70), (3, [0])],
)
def test_registry_frame_round_trips(spark, schema_id, indexes):
    df = spark.range(1).selectExpr(
        f"""{frame_message("X'2201FF'", schema_id, indexes)} AS value"""
    )
    value, header_length, parsed_id = df.selectExpr(
        "value", frame_length("value"), frame_schema_id("value")
    ).first()
    assert wire.unframe(bytes(value)) == (schema_id, b"\x22\x01\xff")
    assert (header_length, parsed_id) == (len(value) - 3, schema_id)


def test_corrupt_values_decode_to_nulls(spark):
    assert set(decode_changes(spark, [value.hex() for value in CORRUPT_VALUES])) == {
        (None, None, None, None)
    }
