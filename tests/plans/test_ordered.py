"""Tests that chunked running aggregates match standard window functions."""

import random

import pytest

from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from wakeline.plans.ordered import (
    ChunkedOrdering,
    RunningAggregate,
    aggregate_as_of,
    assign_range_chunks,
)

ASCENDING_WINDOW = "PARTITION BY key ORDER BY place, id"


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half its rows on one key and some nulls in key, place and value."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [None, *"abcdefgxy"]
    data = [
        (
            rng.choice(keys),
            rng.choice([None, *range(-20, 20)]),
            row_id,
            rng.choice([None, *range(-9, 9)]),
        )
        for row_id in range(800)
    ]
    return create_df(spark, "key string, place int, id int, value int", data)


def assert_equals_plain_windows(df, ordering):
    actual_df = ordering.scan(
        df,
        total=RunningAggregate("sum", "value"),
        highest=RunningAggregate("max", "value", inclusive=False),
        lowest=RunningAggregate("min", "value", ahead=True),
        earlier=ordering.previous("value"),
        later=ordering.following("value"),
    )
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({ASCENDING_WINDOW}), 0) AS total",
        f"max(value) OVER ({ASCENDING_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest",
        f"min(value) OVER ({ASCENDING_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest",
        f"lag(struct(place, id, value)) OVER ({ASCENDING_WINDOW}) AS earlier",
        f"lead(struct(place, id, value)) OVER ({ASCENDING_WINDOW}) AS later",
    )
    assert collect_rows(actual_df.orderBy("id")) == collect_rows(
        expected_df.orderBy("id")
    )


def test_fixed_width_chunks_match_window_functions(rows, as_if_large):
    assert_equals_plain_windows(
        rows, ChunkedOrdering(["key"], ["place", "id"], "shiftright(place, 2)")
    )


def test_sampled_range_chunks_split_hot_key(rows, as_if_large):
    chunked_df, ordering = assign_range_chunks(rows, ["key"], ["place", "id"])
    chunk_sizes = [
        row["count"]
        for row in chunked_df.filter("key = 'hot'")
        .groupBy(ordering.chunk)
        .count()
        .collect()
    ]
    assert max(chunk_sizes) < sum(chunk_sizes) / 3
    assert_equals_plain_windows(chunked_df, ordering)


@pytest.mark.parametrize("ahead", [False, True])
def test_as_of_aggregate_respects_direction_and_includes_ties(spark, ahead):
    rng = random.Random(2)
    facts = [
        (rng.choice("ab"), rng.randrange(0, 60, 3), rng.randrange(100))
        for _ in range(40)
    ]
    probes = [(key, position) for key in "abc" for position in range(-2, 64)]
    actual_df = aggregate_as_of(
        create_df(spark, "key string, place int", probes),
        create_df(spark, "key string, place int, value int", facts),
        ["key"],
        "place",
        "shiftright(place, 3)",
        total=RunningAggregate("sum", "value", ahead=ahead),
    )

    def compute_expected_total(key, position):
        return sum(
            value
            for fact_key, fact_position, value in facts
            if fact_key == key
            and (fact_position >= position if ahead else fact_position <= position)
        )

    assert_same_rows(
        collect_rows(actual_df),
        [
            {
                "key": key,
                "place": position,
                "total": compute_expected_total(key, position),
            }
            for key, position in probes
        ],
    )


def test_as_of_aggregate_rejects_mixed_directions(rows):
    with pytest.raises(ValueError, match="same direction"):
        aggregate_as_of(
            rows,
            rows,
            ["key"],
            "place",
            "0",
            a=RunningAggregate("sum", "value"),
            b=RunningAggregate("sum", "value", ahead=True),
        )
