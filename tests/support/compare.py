"""Helpers for comparing results as multisets of rows."""

import math

import pyarrow as pa


def to_utc(table):
    """Cast an Arrow table's timestamp columns to UTC."""
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            (field.name, utc_type if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        )
    )


def collect_rows(df):
    """Collect a DataFrame's rows as dicts with UTC timestamps."""
    return to_utc(df.toArrow()).to_pylist()


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(found, expected): {mismatches} in {actual_row}; {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(
        expected
    ), f"first extra row: {(actual[len(expected) :] or expected[len(actual) :])[0]}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected


def _sort_key(row):
    non_float_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for _, value in sorted(row.items())
    ]
    return non_float_key, [
        value for _, value in sorted(row.items()) if isinstance(value, float)
    ]
