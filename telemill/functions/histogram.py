"""Fixed-bucket latency histogram. All clients use the same buckets, so their counts can be merged."""

from __future__ import annotations

from telemill.functions.rule import let, quote_all, rule

# Inclusive upper bounds in milliseconds. An extra overflow bucket holds larger values and NaN.
BOUNDS_MS = (50, 100, 250, 500, 1000, 2500, 5000, 10000)
LABELS = (*map(str, BOUNDS_MS), "inf")

_LABELS_SQL = f"array({quote_all(LABELS)})"


@rule
def bucket_index(duration_ms: str) -> str:
    """Return the zero-based bucket index for a duration."""
    cases = " ".join(
        f"WHEN {duration_ms} <= {bound} THEN {index}"
        for index, bound in enumerate(BOUNDS_MS)
    )
    return f"CASE {cases} ELSE {len(BOUNDS_MS)} END"


@rule
def bucket_label(duration_ms: str) -> str:
    """Return the bucket label for a duration, from '50' to 'inf'."""
    return f"{_LABELS_SQL}[{bucket_index.sql(duration_ms)}]"


@rule
def count_buckets(duration_ms: str) -> str:
    """Aggregate durations into an array with one count per bucket."""
    bucket = bucket_index.sql(duration_ms)
    return (
        "array("
        + ", ".join(f"count_if({bucket} = {index})" for index in range(len(LABELS)))
        + ")"
    )


@rule
def merge_buckets(counts: str) -> str:
    """Aggregate arrays of bucket counts by summing them element-wise."""
    return (
        "array("
        + ", ".join(f"sum({counts}[{index}])" for index in range(len(LABELS)))
        + ")"
    )


@rule
def labelled_counts(counts: str) -> str:
    """Convert bucket counts to wire format: a map from label to count that omits empty buckets."""
    return f"map_filter(map_from_arrays({_LABELS_SQL}, {counts}), (_label, _count) -> _count > 0)"


@rule
def ordered_counts(histogram: str) -> str:
    """Convert a map from label to count into an array with one count per bucket."""
    return (
        "array("
        + ", ".join(f"coalesce({histogram}['{label}'], 0)" for label in LABELS)
        + ")"
    )


@rule
def histogram_percentile(counts: str, max_ms: str, *, percent: int) -> str:
    """Estimate a percentile as the upper bound of the bucket that contains it, capped at `max_ms`."""

    def sum_counts(bucket_counts: str) -> str:
        return f"aggregate({bucket_counts}, CAST(0 AS DECIMAL(38, 0)), (_sum, _count) -> _sum + _count)"

    def find_upper_bound(total_count: str) -> str:
        reaches_percentile = f"{sum_counts(f'slice({counts}, 1, _index + 1)')} * 100 >= {total_count} * {percent}"
        return f"get(filter(array{BOUNDS_MS}, (_bound, _index) -> {reaches_percentile}), 0)"

    return f"least(double({let(sum_counts(counts), find_upper_bound)}), {max_ms})"
