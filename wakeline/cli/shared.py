"""Options shared across commands, and helpers that build objects from them."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.codec import Codec, native_by_default
from wakeline.functions.descriptors import ENVELOPE_MESSAGE_NAME
from wakeline.session import build_session, iceberg_settings
from wakeline.sources.change_table import (
    ChangeTable,
    IcebergChangeTable,
    ParquetChangeTable,
)
from wakeline.sources.file_log import DEFAULT_SEGMENT_RECORDS, FileLog
from wakeline.sources.files import Folder
from wakeline.sources.kafka_log import KafkaLog
from wakeline.sources.log import WritableLog
from wakeline.sources.registry import schema_from_file


def get_or_create_session(options: Namespace) -> SparkSession:
    """Return the active Spark session, or create one, with an Iceberg catalog if the options specify a warehouse."""
    warehouse = vars(options).get("iceberg_warehouse")
    spark_config = (
        iceberg_settings(options.table.partition(".")[0], warehouse)
        if warehouse
        else None
    )
    return SparkSession.getActiveSession() or build_session("wakeline", spark_config)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or exit if it does not exist, so that a mistyped path is not read as an empty table."""
    if not Folder(spark, path).exists(""):
        raise SystemExit(f"there is no table at {path}")
    return path


def add_log_options(parser: ArgumentParser, required: bool = True) -> None:
    """Add the options for ``open_log`` and ``build_codec``."""
    log_group = parser.add_mutually_exclusive_group(required=required)
    log_group.add_argument("--bootstrap-servers", metavar="HOSTS", help="Kafka brokers")
    log_group.add_argument(
        "--log", metavar="PATH", help="folder of a file log, instead of Kafka"
    )
    add = parser.add_argument
    add(
        "--kafka",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="Kafka client setting; repeatable",
    )
    add(
        "--segment-records",
        type=int,
        default=DEFAULT_SEGMENT_RECORDS,
        help="new file log: most records in a file",
    )
    add("--partitions", type=int, default=1, help="file log: partitions of a new topic")
    add(
        "--descriptor",
        metavar="PATH",
        help="compiled descriptor set, instead of the built-in envelope",
    )
    add(
        "--message",
        default=ENVELOPE_MESSAGE_NAME,
        help="full name of the envelope in that descriptor set",
    )
    add("--native-protobuf", action="store_true", help="use the spark-protobuf package")


def open_log(
    spark: SparkSession, options: Namespace, default_servers: str | None = None
) -> WritableLog:
    """Open the file log if ``--log`` is set, otherwise the Kafka log."""
    if options.log:
        return FileLog(spark, options.log, options.segment_records, options.partitions)
    client_config = dict(setting.split("=", 1) for setting in options.kafka)
    return KafkaLog(spark, options.bootstrap_servers or default_servers, client_config)


def build_codec(spark: SparkSession, options: Namespace) -> Codec:
    """Build a codec from the configured descriptor set, defaulting to the built-in envelope schema."""
    use_native = options.native_protobuf or native_by_default()
    if options.descriptor:
        return Codec(
            schema_from_file(spark, options.descriptor, options.message), use_native
        )
    return Codec(native=use_native)


def add_table_options(parser: ArgumentParser) -> None:
    """Add the options for ``get_change_table``."""
    parser.add_argument(
        "--table",
        required=True,
        help="namespace.table, or catalog.namespace.table for Iceberg",
    )
    storage_group = parser.add_mutually_exclusive_group(required=True)
    storage_group.add_argument(
        "--location", metavar="PATH", help="folder of a Parquet table"
    )
    storage_group.add_argument(
        "--iceberg-warehouse", metavar="PATH", help="warehouse of an Iceberg table"
    )


def get_change_table(spark: SparkSession, options: Namespace) -> ChangeTable:
    """Return the configured Iceberg or Parquet change table, which may not exist yet."""
    if options.iceberg_warehouse:
        return IcebergChangeTable(spark, options.table)
    return ParquetChangeTable(spark, options.table, options.location)


def add_output_options(parser: ArgumentParser) -> None:
    """Add the option for ``write_or_show``."""
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="new folder for the result, which is otherwise previewed",
    )


def write_or_show(df: DataFrame, options: Namespace) -> None:
    """Write the DataFrame as Parquet if ``--output`` is set, otherwise print its first rows."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=60)
