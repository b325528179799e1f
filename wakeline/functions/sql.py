"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to aliased columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def quoted(text: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct expression from ``{name: expression}`` fields."""
    return f"named_struct({comma_separated(f'{quoted(name)}, {value}' for name, value in fields.items())})"


def with_pushdown_barrier(expression: str) -> str:
    """Wrap an expensive top-level select expression so predicate pushdown cannot copy it into downstream filters.

    The optimizer pushes filters through projections by inlining their expressions, but not through a generator.
    """
    return f"explode(array({expression}))"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    return rf"(NOT coalesce({text} RLIKE r'\P{{javaWhitespace}}', false))"


def or_default(text: str, default: str) -> str:
    """Replace blank text with the literal ``default``, leaving other values unchanged."""
    return f"if({is_blank(text)}, {quoted(default)}, {text})"


def at_least_zero(number: str) -> str:
    """Clamp negative numbers to 0. Unlike ``greatest``, this preserves nulls."""
    return f"if({number} < 0, 0, {number})"


def digest(value: str) -> str:
    """Hash a string or binary value with SHA-256, so equality checks shuffle 32 bytes instead of the full value."""
    return f"unhex(sha2({value}, 256))"
