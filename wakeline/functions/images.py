"""Parse the JSON row images of the change table.

Input that is not a single JSON object is treated as a missing image, and a field of the wrong type as null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wakeline.functions.sql import struct
from wakeline.functions.strict_json import deduplicate_entries, with_json
from wakeline.schemas import ROW_IMAGE, to_struct_type

# Predicate on `schema_of_variant` that a JSON value must satisfy to be cast to each Spark type.
_JSON_TYPE_CHECKS = {
    "string": "= 'STRING'",
    "boolean": "= 'BOOLEAN'",
    "int": "= 'BIGINT'",
    "bigint": "= 'BIGINT'",
    "double": "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}

# Matches any number that the parser might reformat. Values such as 5000.0 and 12.35 round-trip unchanged.
_NON_CANONICAL_NUMBER_PATTERN = (
    r":\s*+(?:-0|-?(?!\d{1,7}\.(?:0|\d{0,2}[1-9])[,}])\d++[.eE])"
)

# Matches top-level numeric fields. Each match starts where the previous one ended and skips
# strings and nested values, so digits inside them are not matched.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\]}}]'
_NESTED_CONTAINER_PATTERN = (
    rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++|{_FLAT_CONTAINER_PATTERN})*+[\]}}]'
)
_SKIP_PATTERN = (
    rf'(?:\A\s*+\{{)?(?:{_STRING_PATTERN}|[^"\d\[{{-]++|{_NESTED_CONTAINER_PATTERN})*+'
)
_NUMERIC_FIELD_PATTERN = rf"\G((?>{_SKIP_PATTERN}))(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}}])"


def with_image(
    df: DataFrame,
    output_col: str,
    json_expr: str,
    fields: Sequence[str] = ("id",),
    types: Mapping[str, str] = ROW_IMAGE,
) -> DataFrame:
    """Parse the given fields of a row image into the struct ``output_col``, which is null if the image is missing."""
    typed_fields = {
        field: f"""CASE WHEN schema_of_variant(_members.{field}) {_JSON_TYPE_CHECKS[types[field]]}
                    THEN try_cast(_members.{field} AS {types[field]}) END"""
        for field in fields
    }
    parsed_df = with_json(
        df, "_members", json_expr, to_struct_type(dict.fromkeys(fields, "variant"))
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_members)",
        f"if(_members IS NULL, NULL, {struct(typed_fields)}) AS {output_col}",
    )


def with_image_fields(df: DataFrame, output_col: str, json_expr: str) -> DataFrame:
    """Add ``output_col``, a map from each top-level key of a row image to its value as a string.

    Strings are unescaped; numbers and booleans keep their original formatting. The parser would reformat ``1.50``
    to ``1.5``, so such numbers are quoted first. The map is null if the image is missing.
    """
    with_quoted_numbers = (
        f"""regexp_replace({json_expr}, r'{_NUMERIC_FIELD_PATTERN}', '$1"$2"')"""
    )
    prepared_json = f"if({json_expr} RLIKE r'{_NON_CANONICAL_NUMBER_PATTERN}', {with_quoted_numbers}, {json_expr})"
    parsed_df = with_json(df, "_fields", prepared_json, "map<string, string>")
    # Building a map costs as much as parsing it, so only rebuild maps with duplicate keys.
    has_duplicate_keys = "size(array_distinct(map_keys(_fields))) < size(_fields)"
    deduplicated = f"map_from_entries({deduplicate_entries('map_entries(_fields)')})"
    return parsed_df.selectExpr(
        "* EXCEPT (_fields)",
        f"if({has_duplicate_keys}, {deduplicated}, _fields) AS {output_col}",
    )


def with_customer(changes_df: DataFrame, after_fields: Sequence[str] = ()) -> DataFrame:
    """Add the ``after`` struct and ``customer_id``, taken from the after image with the before image as fallback.

    The before image is parsed only when the after image has no id.
    """
    after_df = with_image(changes_df, "after", "after_json", ("id", *after_fields))
    images_df = with_image(
        after_df, "_before", "CASE WHEN after.id IS NULL THEN before_json END"
    )
    return images_df.selectExpr(
        "* EXCEPT (_before)", "coalesce(after.id, _before.id) AS customer_id"
    )
