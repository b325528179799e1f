"""Tests for the timestamp and string SQL helpers, run in a non-UTC session time zone."""

from datetime import date, datetime, timezone

import pytest

from tests.support.compare import collect_rows
from wakeline.functions import times
from wakeline.functions.sql import at_least_zero, is_blank, or_default, quoted


def evaluate(spark, *expressions):
    (row,) = collect_rows(
        spark.range(1).selectExpr(
            *(f"{expr} AS c{i}" for i, expr in enumerate(expressions))
        )
    )
    return list(row.values())


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_utc_date_rolls_over_at_utc_midnight_including_before_epoch(spark):
    timestamps = [
        utc(2025, 3, 8, 23, 59, 59, 999_999),
        utc(2025, 3, 9),
        utc(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    dates = evaluate(
        spark, *(times.utc_date(times.timestamp_literal(ts)) for ts in timestamps)
    )
    assert dates == [date(2025, 3, 8), date(2025, 3, 9), date(1969, 12, 31)]


def test_event_time_is_exact_and_null_when_out_of_range(spark):
    millis = ["1073741824001", "253402300799999", "253402300800000", "-62135596800001"]
    expected = [
        utc(2004, 1, 10, 13, 37, 4, 1_000),
        utc(9999, 12, 31, 23, 59, 59, 999_000),
        None,
        None,
    ]
    assert evaluate(spark, *map(times.event_time, millis)) == expected


def test_timestamp_on_tick_boundary_maps_to_that_tick(spark):
    ticks = (
        times.next_tick_number(f"timestamp_micros({micros})", 30)
        for micros in (-1, 0, 1, 30_000_000)
    )
    assert evaluate(spark, *ticks) == [0, 0, 1, 1]


def test_iso_format_uses_utc_even_in_session_dst_gap(spark):
    ts = utc(2025, 3, 9, 2, 30, 0, 250_000)
    iso_expr = times.to_iso(times.timestamp_literal(ts))
    assert evaluate(spark, iso_expr, times.from_iso(iso_expr)) == [
        "2025-03-09T02:30:00.250000+00:00",
        ts,
    ]
    assert evaluate(
        spark, times.from_iso("'2025-03-09T02:30:00'"), times.from_iso("'now'")
    ) == [None, None]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime(2025, 3, 9))


def test_quoted_escapes_special_characters(spark):
    edge_cases = ["it's", "a\\'b\\", "${spark.app.name}", "%_\\n\n", "🙂"]
    assert evaluate(spark, *map(quoted, edge_cases)) == edge_cases


def test_blank_strings_use_default_and_other_strings_are_not_trimmed(spark):
    assert evaluate(
        spark, *map(is_blank, ["string(NULL)", "''", "' \t '", "' x'"])
    ) == [True, True, True, False]
    assert evaluate(spark, or_default("' '", "tx"), or_default("' p '", "tx")) == [
        "tx",
        " p ",
    ]


def test_at_least_zero_clamps_negatives_and_preserves_null(spark):
    assert evaluate(spark, *map(at_least_zero, ["-2", "3", "int(NULL)"])) == [
        0,
        3,
        None,
    ]
