"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from telemill.functions.rule import rule

# 2^14 registers give a standard error below 1% in at most 16 KB, and near-exact results at low cardinality.
PRECISION = 14


@rule
def distinct_sketch(value: str) -> str:
    """Aggregate non-null values into a HyperLogLog sketch, which does not store the raw values."""
    # Hash first, because hll_sketch_agg ignores empty strings.
    return f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {PRECISION})"
