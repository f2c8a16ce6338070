"""Order-insensitive row comparison, with a tolerance for floating-point sums."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def rows_of(result) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(
                *(
                    column.to_pylist(maps_as_pydicts="strict")
                    for column in result.columns
                )
            )
        )
    return [tuple(row) for row in result]


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return repr(sorted(value.items()))
    if isinstance(value, float):
        return f"{value + 0.0:.6e}"
    return repr(value.timestamp() if hasattr(value, "timestamp") else value)


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    # Put floats last in the sort key so that rounding differences do not reorder rows.
    return sorted(
        rows,
        key=lambda row: [
            _sort_key(v) for v in sorted(row, key=lambda v: isinstance(v, float))
        ],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(rows_of(actual))
    expected = _sort_rows(rows_of(expected))
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got    {actual_row!r:.900}\nwanted {expected_row!r:.900}\n({len(actual)} rows, {len(expected)} wanted)"
    assert len(actual) == len(expected)
