"""Rules for numeric measurements, which may include NaN, infinities and non-numeric text."""

from __future__ import annotations

from telemill.functions.rule import quote, rule

_JSON_NUMBER = quote(r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")


@rule
def is_finite(number: str) -> str:
    """Check that the number is neither NaN nor infinite, using a range comparison to allow predicate pushdown."""
    return f"{number} > double('-inf') AND {number} < double('inf')"


@rule
def finite_or_null(number: str) -> str:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return f"IF({is_finite.sql(number)}, {number}, NULL)"


@rule
def to_hundredths(number: str) -> str:
    """Round to two decimals, half away from zero. Rounds the binary value times 100 to match client behaviour."""
    return f"round({number} * 100D) / 100D"


@rule
def steady_sum(number: str) -> str:
    """Sum doubles deterministically, so that the last digits do not depend on row order.

    The integer parts, the next 26 bits and the remainders are summed separately. For measurements of
    typical magnitude and count, none of these sums has rounding error. NaN and infinity propagate.
    """
    fraction = f"nanvl({number} - rint({number}), 0D)"
    quantized_fraction = f"rint({fraction} * {2**26}) / {2**26}"
    return f"sum(rint({number})) + (sum({quantized_fraction}) + sum({fraction} - {quantized_fraction}))"


@rule
def metric_value(text: str) -> str:
    """Parse a metric value as one finite JSON number, or null if invalid. A counter with no value defaults to 1."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} IS NULL THEN 1D WHEN {text} RLIKE {_JSON_NUMBER} THEN {finite_or_null.sql(number)} END"
