"""Load message schemas from descriptor files and from the schema registry table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.descriptors import ENVELOPE_SCHEMA_ID, MessageSchema
from wakeline.sources.files import read_file
from wakeline.sources.tables import collect_bounded

# Each schema version adds a decoder to the query plan.
MAX_VERSIONS = 500


def schema_from_file(
    spark: SparkSession, path: str, message_name: str
) -> MessageSchema:
    """Load a compiled descriptor set from a local path, a shared file system or an object store."""
    return MessageSchema(read_file(spark, path), message_name)


def get_registered_schemas(schema_versions: DataFrame) -> dict[int, MessageSchema]:
    """Return all registered schema versions, keyed by schema ID."""
    versions = collect_bounded(schema_versions, "schema versions", MAX_VERSIONS)
    if not versions:
        raise ValueError("the schema registry is empty")
    return {
        row.schema_id: MessageSchema(bytes(row.descriptor_set), row.message_name)
        for row in versions
    }


def get_base_schema(schema_versions: DataFrame) -> MessageSchema:
    """Return version 1, which all later versions extend, falling back to the lowest registered version."""
    return _first(
        schema_versions.sort(
            schema_versions.schema_id != ENVELOPE_SCHEMA_ID, "schema_id"
        )
    )


def get_latest_schema(schema_versions: DataFrame) -> MessageSchema:
    """Return the highest registered schema version."""
    return _first(schema_versions.sort("schema_id", ascending=False))


def _first(schema_versions: DataFrame) -> MessageSchema:
    (schema,) = get_registered_schemas(schema_versions.limit(1)).values()
    return schema
