"""Test helpers for building rows and logs and inspecting query plans."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import wire
from tests.support.folders import MIDNIGHT, at, to_epoch_millis
from wakeline.schemas import TABLES, to_ddl
from wakeline.sources.file_log import FileLog


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a table name or a DDL string."""
    spark_schema = StructType.fromDDL(
        to_ddl(TABLES[schema]) if schema in TABLES else schema
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def column(df, name):
    """Collect a DataFrame column as a list."""
    return df.select(name).toArrow().column(0).to_pylist()


def update(customer_id="7", scn=1, seconds=0, op="u", **image):
    """Encode a change event for one customer as an unframed record value."""
    source = {"db": "SHOP", "schema": "APP", "table": "CUSTOMERS", "commit_scn": scn}
    side = "before" if op == "d" else "after"
    return wire.encode(
        {
            side: {"id": customer_id, **image},
            "source": source,
            "op": op,
            "ts_ms": to_epoch_millis(at(seconds)),
        }
    )


def record(offset, value=b"", seconds=0, topic="main", partition=0, key=None):
    position = {"topic": topic, "log_partition": partition, "log_offset": offset}
    return {
        **position,
        "log_ts": at(seconds),
        "timestamp_type": 0,
        "record_key": key,
        "record_value": value,
    }


def make_change(offset, **columns):
    position = {"kafka_topic": "main", "kafka_partition": 0, "kafka_offset": offset}
    return {
        **position,
        "kafka_timestamp": MIDNIGHT,
        "iceberg_written_at": MIDNIGHT,
        **columns,
    }


def commit(seq, offset, group="g", topic="main", partition=0, seconds=0):
    series = {"consumer_group": group, "topic": topic, "log_partition": partition}
    return {
        "commit_seq": seq,
        **series,
        "next_offset": offset,
        "committed_at": at(seconds),
    }


def sample(seconds, partition=0, **columns):
    series = {
        "scrape_job": "kafka-exporter",
        "consumer_group": "g",
        "topic": "main",
        "log_partition": partition,
    }
    return {"sample_ts": at(seconds), **series, **columns}


def create_file_log(spark, path, records, segment_records=100):
    log = FileLog(spark, str(path), segment_records)
    log.restore(create_df(spark, "log_records", records))
    return log


def uncommit_last_batch(checkpoint):
    """Delete the checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
    last_batch_id = max(
        int(path.name)
        for path in Path(checkpoint, "commits").glob("[0-9]*")
        if path.name.isdigit()
    )
    for path in Path(checkpoint, "commits").iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def get_physical_plan(df):
    """Return the physical plan as text. After an action on the same DataFrame, this is the executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
