"""Strict JSON parsing that accepts exactly one well-formed value."""

import secrets

from pyspark.sql import DataFrame

from wakeline.functions.sql import with_pushdown_barrier

_SENTINEL_KEY = secrets.token_hex(8)
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"


def with_json(
    df: DataFrame, output_col: str, json_expr: str, data_type: str
) -> DataFrame:
    """Parse ``json_expr`` into ``output_col``, which is null unless the input is a single JSON value of ``data_type``.

    On its own, ``from_json`` stops reading after the first value and unwraps single-element arrays. To avoid this, the
    input is parsed as the only element of an array, inside a map that must contain exactly two sentinel keys. The keys
    are random, so input that closes the array cannot terminate the map early or inject entries undetected.
    """
    wrapped_json = f"""concat('{{"found":{{"{_SENTINEL_KEY}<":[', {json_expr}, '],"{_SENTINEL_KEY}>":null}}}}')"""
    parsed = f"from_json({wrapped_json}, 'found map<string, array<{data_type}>>, fault string', {_OPTIONS})"
    values = f"_json.found['{_SENTINEL_KEY}<']"
    is_valid = f"map_keys(_json.found) = array('{_SENTINEL_KEY}<', '{_SENTINEL_KEY}>') AND size({values}) = 1 AND _json.fault IS NULL"
    value = with_pushdown_barrier(f"CASE WHEN {is_valid} THEN get({values}, 0) END")
    return df.selectExpr("*", f"{parsed} AS _json").selectExpr(
        "* EXCEPT (_json)", f"{value} AS {output_col}"
    )


def deduplicate_entries(entries: str) -> str:
    """Deduplicate an array of entries by ``key``, keeping the last occurrence. The JSON parser retains duplicates."""
    keys = f"{entries}.key"
    is_last = (
        f"NOT array_contains(slice({keys}, place + 2, size({entries})), entry.key)"
    )
    return f"""if(
        size(array_distinct({keys})) = size({entries}),
        {entries},
        filter({entries}, (entry, place) -> {is_last})
    )"""
