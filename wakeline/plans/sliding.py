"""Sliding windows over series of any length.

A series is split into slices, and rows near a boundary are replicated to the adjacent slice.
Windows can then be evaluated independently per slice, with one shuffle and no join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions.sql import comma_separated

# Slice length as a multiple of the window length, so under 1% of the rows are replicated.
WINDOWS_PER_SLICE = 128


@dataclass(frozen=True)
class SlidingWindows:
    """Per-key sliding windows over an integer column, with lookback ``back`` and lookahead ``ahead``."""

    keys: Sequence[str]
    at: str
    back: int
    ahead: int = 0

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own slice and replicate it to any other slice whose windows include it."""
        first_slice = self._slice(f"{self.at} - {self.ahead}")
        last_slice = self._slice(f"{self.at} + {self.back}")
        return df.selectExpr(
            "*", f"explode(sequence({first_slice}, {last_slice})) AS _slice"
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the replicated rows once the windows have been computed."""
        return df.filter(f"_slice = {self._slice(self.at)}").drop("_slice")

    @property
    def ordered(self) -> str:
        """Window clause for ``lag`` and ``lead``; rows beyond the lookback or lookahead may be missing."""
        return (
            f"PARTITION BY {comma_separated([*self.keys, '_slice'])} ORDER BY {self.at}"
        )

    def between(self, start: int, end: int) -> str:
        """Build a window clause with an inclusive range frame from ``start`` to ``end``; negative means preceding."""
        if start < -self.back or end > self.ahead:
            raise ValueError(f"the frame [{start}, {end}] is out of reach")
        bounds = [
            f"{-bound}L PRECEDING" if bound < 0 else f"{bound}L FOLLOWING"
            for bound in (start, end)
        ]
        return f"{self.ordered} RANGE BETWEEN {bounds[0]} AND {bounds[1]}"

    def _slice(self, position_expr: str) -> str:
        return f"(({position_expr}) div {WINDOWS_PER_SLICE * max(self.back + self.ahead, 1)}L)"
