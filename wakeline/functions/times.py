"""UTC time arithmetic on epoch values, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Epoch milliseconds at the start of year 1 and the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Raises ``ValueError`` for naive datetimes."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return (dt - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> str:
    """Build a SQL timestamp literal from a timezone-aware datetime."""
    return f"timestamp_micros({epoch_micros(dt)}L)"


def event_time(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp without losing precision; null outside years 1 to 9999."""
    return f"CASE WHEN {millis} BETWEEN {_MIN_EPOCH_MILLIS} AND {_MAX_EPOCH_MILLIS} THEN timestamp_millis({millis}) END"


def period_number(ts: str, seconds: int) -> str:
    """Return the index, counted from the epoch, of the tumbling window of length ``seconds`` containing ``ts``."""
    return f"floor(unix_seconds({ts}) / {seconds})"


def period_start(ts: str, seconds: int) -> str:
    """Return the start of the tumbling window of length ``seconds`` containing ``ts``."""
    return f"timestamp_seconds({period_number(ts, seconds)} * {seconds})"


def next_tick_number(ts: str, seconds: int) -> str:
    """Return the index of the first window boundary (a multiple of ``seconds``) at or after ``ts``."""
    return f"({period_number(f'timestamp_micros(unix_micros({ts}) - 1)', seconds)} + 1)"


def utc_date(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({period_number(ts, DAY)}))"


def millis_between(start: str, end: str) -> str:
    """Return the milliseconds from ``start`` to ``end``, flooring both to whole milliseconds first."""
    return f"(unix_millis({end}) - unix_millis({start}))"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def to_iso(ts: str) -> str:
    """Format a timestamp as ISO-8601 UTC with six fractional digits, e.g. ``2025-03-14T00:00:30.250000+00:00``."""
    second_of_day = f"pmod(unix_seconds({ts}), {DAY})"
    return (
        f"format_string('%sT%02d:%02d:%02d.%06d+00:00', string({utc_date(ts)}), {second_of_day} div {HOUR}, "
        f"{second_of_day} div {MINUTE} % 60, {second_of_day} % 60, pmod(unix_micros({ts}), {MICROS_PER_SECOND}))"
    )


def from_iso(text: str) -> str:
    """Parse an ISO-8601 string with a zone offset into a timestamp; null for any other input."""
    pattern = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
    return f"CASE WHEN {text} RLIKE r'{pattern}' THEN try_cast({text} AS timestamp) END"
