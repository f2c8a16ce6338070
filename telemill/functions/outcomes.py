"""Classification of HTTP status codes into payload delivery outcomes."""

from __future__ import annotations

from telemill.functions.rule import rule


@rule
def delivery_outcome(status: str) -> str:
    """Classify a status as 'delivered', 'rejected' (not retryable) or 'failed' (retryable)."""
    return f"""CASE
        WHEN {status} >= 200 AND {status} < 300 THEN 'delivered'
        WHEN {status} >= 400 AND {status} < 500 AND {status} NOT IN (408, 429) THEN 'rejected'
        ELSE 'failed' END"""


@rule
def is_refusal(status: str) -> str:
    """Check whether the status indicates a request timeout, rate limiting or a server error."""
    return f"{status} IN (408, 429) OR {status} >= 500 AND {status} < 600"
