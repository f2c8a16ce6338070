"""UTC timestamp arithmetic, formatting and parsing, independent of the session time zone."""

from __future__ import annotations

from telemill.functions.rule import let, quote, rule

# Durations in microseconds, the unit of `unix_micros`.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_AND_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


@rule
def period_number(time: str, *, length: int) -> str:
    """Return the number of whole periods of `length` microseconds between the epoch and the timestamp."""
    return f"(unix_micros({time}) - pmod(unix_micros({time}), {length})) DIV {length}"


@rule
def period_start(time: str, *, length: int) -> str:
    """Floor the timestamp to a multiple of `length` microseconds, such as its UTC minute or hour."""
    return (
        f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {length}))"
    )


@rule
def utc_day(time: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(int({period_number.sql(time, length=DAY)}))"


@rule
def micros_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return f"unix_micros({end}) - unix_micros({start})"


def _format_wall_clock(time: str) -> str:
    timestamp_ntz = f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + unix_seconds({time}) * INTERVAL '1' SECOND"
    return f"replace(string({timestamp_ntz}), ' ', 'T')"


@rule
def format_seconds(time: str) -> str:
    """Format the timestamp as ISO 8601 truncated to seconds, e.g. 2026-03-02T07:05:09Z."""
    return f"concat({_format_wall_clock(time)}, 'Z')"


@rule
def format_millis(time: str) -> str:
    """Format the timestamp as ISO 8601 truncated to milliseconds, e.g. 2026-03-02T07:05:09.250Z."""
    return f"concat({_format_wall_clock(time)}, '.', lpad(string(pmod(unix_millis({time}), 1000)), 3, '0'), 'Z')"


@rule
def parse_utc(text: str, *, fraction: bool = False) -> str:
    """Parse a timestamp like 2026-03-02T07:05:09Z, or return null. `fraction` allows fractional seconds."""
    pattern = _DATE_AND_TIME + (r"(?:\.[0-9]{1,9})?" if fraction else "") + r"Z\z"
    return let(
        text,
        lambda value: f"IF({value} RLIKE {quote(pattern)}, try_cast({value} AS TIMESTAMP), NULL)",
    )
