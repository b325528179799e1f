"""Convert offsets documents and lag reports between rows and nested JSON.

An offsets document is ``{topic: {partition: offset}}``. A lag report is
``{"consumerGroup": name, "totalLag": sum, "partitions": {topic: {partition: lag}}}``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.sql import (
    with_pushdown_barrier,
    is_blank,
    named_columns,
    struct,
)
from wakeline.functions.strict_json import deduplicate_entries, with_json

_PARTITION_MAP_TYPE = "map<string, map<string, bigint>>"

LAG_REPORT_JSON = "to_json({})".format(
    struct(
        {
            "consumerGroup": "consumer_group",
            "totalLag": "consumer_lag_total",
            "partitions": "consumer_lag_map",
        }
    )
)


def nest_by_partition(
    rows: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Aggregate rows that are unique per key and partition into ``{topic: {partition: value}}`` maps.

    Map keys are sorted lexicographically at both levels. A map holds one entry per log partition, so its size
    does not grow with traffic. Rows whose first value column is null are omitted from the maps, but their
    grouping key still appears in the output.

    Returns:
        The grouping keys, ``partitions``, and ``<value>_map`` and ``<value>_total`` for each value column.
    """

    def collect_sorted_map(key: str, value: str, condition: str) -> str:
        entries = f"collect_list({struct({'key': key, 'value': value})}) FILTER (WHERE {condition})"
        return f"map_from_entries(array_sort({entries}, (a, b) -> int(a.key > b.key) - int(a.key < b.key)))"

    has_value = f"{value_cols[0]} IS NOT NULL"
    topic_aggs = {"entries": f"count_if({has_value})"}
    key_aggs = {"partitions": "coalesce(sum(entries), 0)"}
    for value_col in value_cols:
        topic_aggs[f"{value_col}_entries"] = collect_sorted_map(
            "string(log_partition)", value_col, has_value
        )
        topic_aggs[f"{value_col}_sum"] = f"sum({value_col})"
        key_aggs[f"{value_col}_map"] = collect_sorted_map(
            "topic", f"{value_col}_entries", "entries > 0"
        )
        key_aggs[f"{value_col}_total"] = f"coalesce(sum({value_col}_sum), 0)"
    # Partial aggregation cannot reduce the data, so repartition by key once for both aggregation levels.
    partitioned_df = rows.repartition(*keys) if keys else rows
    return (
        partitioned_df.groupBy(*keys, "topic")
        .agg(*named_columns(**topic_aggs))
        .groupBy(*keys)
        .agg(*named_columns(**key_aggs))
    )


def build_offsets_documents(
    offsets_df: DataFrame, keys: Sequence[str], offset_col: str
) -> DataFrame:
    """Build one offsets document per key, as ``offsets_json``, with its partition count in ``partitions``."""
    nested_df = nest_by_partition(offsets_df, keys, offset_col)
    return nested_df.selectExpr(
        *keys, f"to_json({offset_col}_map) AS offsets_json", "partitions"
    )


def build_lag_reports(lags_df: DataFrame) -> DataFrame:
    """Build one lag report per consumer group, excluding partitions with null lag."""
    nested_df = nest_by_partition(lags_df, ["consumer_group"], "consumer_lag")
    return nested_df.selectExpr(
        "consumer_group",
        "consumer_lag_total AS total_lag",
        f"{LAG_REPORT_JSON} AS report_json",
    )


def with_offset_entries(rows: DataFrame, text: str) -> DataFrame:
    """Parse an offsets document into an ``entries`` column, which is null if the document is missing or invalid."""
    return _with_entries(
        with_json(rows, "_document", text, _PARTITION_MAP_TYPE), "_document"
    ).drop("_document")


def with_report_entries(rows: DataFrame, text: str) -> DataFrame:
    """Parse a lag report into a ``report`` struct and add its lags as ``entries`` (null for an invalid report)."""
    reports_df = with_json(
        rows,
        "report",
        text,
        f"struct<totalLag bigint, partitions {_PARTITION_MAP_TYPE}>",
    )
    return _with_entries(
        reports_df, "CASE WHEN report.totalLag IS NOT NULL THEN report.partitions END"
    )


def expand_offsets(
    rows: DataFrame, text: str, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Explode offsets documents into rows of ``topic``, ``log_partition``, ``next_offset`` and ``is_valid``.

    A blank document, or one without entries, produces no rows. An invalid document produces a single row with
    ``is_valid`` false, or fails the query if ``strict`` is set.
    """
    on_invalid = (
        f"raise_error(concat('invalid offsets document: ', {text}))"
        if strict
        else "array(NULL)"
    )
    return (
        with_offset_entries(rows.filter(f"NOT {is_blank(text)}"), text)
        .selectExpr(*keep, f"explode(coalesce(entries, {on_invalid})) AS entry")
        .selectExpr(
            *keep,
            "entry.topic",
            "entry.log_partition",
            "entry.value AS next_offset",
            "entry IS NOT NULL AS is_valid",
        )
    )


def read_offsets(spark: SparkSession, document: str) -> DataFrame:
    """Parse a single offsets document into rows using ``expand_offsets``."""
    return expand_offsets(
        spark.sql("SELECT string(:text) AS document", {"text": document}), "document"
    )


def _with_entries(rows: DataFrame, partition_map: str) -> DataFrame:
    """Add ``entries``, the sorted ``(topic, log_partition, value)`` structs of a parsed document.

    Duplicate keys keep their last value. ``entries`` is null if the document is null, contains a null, or has a
    partition key that is not a 32-bit decimal integer.
    """
    partition = (
        r"CASE WHEN p.key RLIKE r'\A[+-]?[0-9]+\z' THEN try_cast(p.key AS int) END"
    )
    entry = struct(
        {
            "key": struct({"topic": "t.key", "log_partition": partition}),
            "value": "p.value",
        }
    )
    flattened = f"flatten(transform({deduplicate_entries('_topics')}, t -> transform(map_entries(t.value), p -> {entry})))"
    output_entry = struct(
        {
            "topic": "e.key.topic",
            "log_partition": "e.key.log_partition",
            "value": "e.value",
        }
    )
    is_valid = (
        "forall(_unique, e -> e.log_partition IS NOT NULL AND e.value IS NOT NULL)"
    )
    entries = with_pushdown_barrier(
        f"CASE WHEN {is_valid} THEN sort_array(_unique) END"
    )
    return (
        rows.selectExpr("*", f"map_entries({partition_map}) AS _topics")
        .selectExpr("* EXCEPT (_topics)", f"{flattened} AS _flat")
        .selectExpr(
            "* EXCEPT (_flat)",
            f"transform({deduplicate_entries('_flat')}, e -> {output_entry}) AS _unique",
        )
        .selectExpr("* EXCEPT (_unique)", f"{entries} AS entries")
    )
