"""Helpers for span kinds and for W3C Trace Context IDs and headers."""

from __future__ import annotations

from telemill.functions.rule import let, quote, quote_all, rule
from telemill.functions.text import known_or_other

# Span kinds supported by the receiver.
SPAN_KINDS = ("controller", "service", "database", "redis", "http", "job", "other")


def _is_valid_id(text: str, num_digits: int) -> str:
    pattern = quote(rf"\A(?!0+\z)[0-9a-f]{{{num_digits}}}\z")
    return f"coalesce({text} RLIKE {pattern}, false)"


@rule
def is_trace_id(text: str) -> str:
    """Check whether the text is 32 lowercase hex digits and not all zeros."""
    return _is_valid_id(text, 32)


@rule
def is_span_id(text: str) -> str:
    """Check whether the text is 16 lowercase hex digits and not all zeros."""
    return _is_valid_id(text, 16)


@rule
def is_span_kind(kind: str) -> str:
    """Check whether the receiver supports this span kind."""
    return f"coalesce({kind} IN ({quote_all(SPAN_KINDS)}), false)"


@rule
def span_kind(kind: str) -> str:
    """Return the span kind if it is supported, otherwise 'other'."""
    return known_or_other.sql(kind, known=SPAN_KINDS)


@rule
def traceparent(trace_id: str, span_id: str) -> str:
    """Build the `traceparent` header that propagates the trace downstream with this span as the parent."""
    return f"concat('00-', {trace_id}, '-', {span_id}, '-01')"


@rule
def parse_traceparent(header: str) -> str:
    """Parse a version-00 header into `trace_id` and `span_id`, or return null if it is invalid."""
    pattern = quote(r"\A00-[^-]+-[^-]+-[0-9a-f]{2}\z")

    def extract_ids(parts: str) -> str:
        is_valid = f"{header} RLIKE {pattern} AND {is_trace_id.sql(f'{parts}[1]')} AND {is_span_id.sql(f'{parts}[2]')}"
        return f"IF({is_valid}, struct({parts}[1] AS trace_id, {parts}[2] AS span_id), NULL)"

    return let(f"split({header}, '-')", extract_ids)
