"""Tests that sliding windows and run detection are correct across partition boundaries."""

import random
from itertools import accumulate

import pytest

from tests.support.builders import create_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import at
from wakeline.plans.runs import find_runs
from wakeline.plans.sliding import SlidingWindows

HOUR = 3_600


def test_sliding_windows_span_slice_boundaries(spark):
    rng = random.Random(3)
    points = [
        (key, position, rng.randrange(100))
        for key in "ab"
        for position in range(-1_500, 1_500)
        if rng.random() < 0.7
    ]
    df = create_df(spark, "key string, place bigint, value int", points)
    sliding = SlidingWindows(["key"], "place", back=3, ahead=2)
    replicated_df = sliding.spread(df)
    assert len(points) < replicated_df.count() < 1.02 * len(points)

    actual_df = sliding.gather(
        replicated_df.selectExpr(
            "*", f"sum(value) OVER ({sliding.between(-3, 2)}) AS total"
        )
    )
    window_spec = (
        "PARTITION BY key ORDER BY place RANGE BETWEEN 3 PRECEDING AND 2 FOLLOWING"
    )
    assert_same_rows(
        collect_rows(actual_df),
        collect_rows(df.selectExpr("*", f"sum(value) OVER ({window_spec}) AS total")),
    )


def test_rejects_window_frame_exceeding_slice_overlap():
    with pytest.raises(ValueError, match="out of reach"):
        SlidingWindows(["key"], "place", back=3).between(-3, 1)


def test_finds_runs_spanning_multiple_days(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for key, change_probability in (("steady", 0.01), ("jumpy", 0.4), ("constant", 0)):
        state, runs = None, []
        for hour in accumulate(rng.choices([1, 2, 30, 31], [60, 20, 2, 1], k=400)):
            state = (
                rng.choice([None, 1, 2]) if rng.random() < change_probability else state
            )
            ts = at(hour * HOUR)
            rows.append((key, ts, state))
            if (
                not runs
                or runs[-1]["state"] != state
                or (ts - runs[-1]["ended_at"]).total_seconds() > 30 * HOUR
            ):
                runs.append(
                    {
                        "key": key,
                        "state": state,
                        "started_at": ts,
                        "size": 0,
                        "is_last": False,
                    }
                )
            runs[-1].update(ended_at=ts, size=runs[-1]["size"] + 1)
        expected += [*runs[:-1], {**runs[-1], "is_last": True}]

    actual_df = find_runs(
        create_df(spark, "key string, ts timestamp, level int", rows),
        ["key"],
        start="ts",
        state="level",
        max_gap_micros=30 * HOUR * 1_000_000,
        measures={"size": ("sum", "1")},
    )
    assert max(run["ended_at"] - run["started_at"] for run in expected).days > 3
    assert_same_rows(collect_rows(actual_df), expected)
