"""Helpers for writing Python rows to Parquet data folders and reading them back."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from google.protobuf import descriptor_pb2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.wire import IMAGE_VERSIONS
from wakeline.functions.descriptors import envelope_schema
from wakeline.schemas import TABLES, to_ddl

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MIDNIGHT = datetime(2025, 3, 14, tzinfo=timezone.utc)


def at(seconds, start=MIDNIGHT):
    return start + timedelta(seconds=seconds)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def schema_versions():
    """Build schema registry rows for the built-in envelope and two later versions that add row image fields."""
    rows = []
    for schema_id, fields in IMAGE_VERSIONS.items():
        descriptor_set = descriptor_pb2.FileDescriptorSet.FromString(
            envelope_schema().descriptor_set
        )
        image_descriptor = descriptor_set.file[0].message_type[1]
        for field_number, (name, dtype) in list(enumerate(fields.items(), start=1))[
            len(image_descriptor.field) :
        ]:
            proto_type = "TYPE_STRING" if dtype == "string" else "TYPE_INT32"
            image_descriptor.field.add(
                name=name, number=field_number, label="LABEL_OPTIONAL", type=proto_type
            )
        rows.append(
            {
                "schema_id": schema_id,
                "message_name": envelope_schema().message_name,
                "descriptor_set": descriptor_set.SerializeToString(),
                "registered_at": MIDNIGHT,
            }
        )
    return rows


def write_tables(path, **tables):
    """Write each table to Parquet from a list of dicts. Omitted data tables are empty; omitted columns are null."""
    tables.setdefault("schema_versions", schema_versions())
    Path(path).mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{path}/{name}.parquet",
            row_group_size=100,
        )
    return str(path)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, query):
    """Run a DuckDB query against the folder's tables, using a session time zone far from UTC."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'Asia/Kathmandu'")
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
