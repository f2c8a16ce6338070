"""Matching of user-supplied regular expressions, with protection against catastrophic backtracking (ReDoS).

Spark's regex engine backtracks without limit: `(.*a){12}$` takes hours on a 60-character host name.
Patterns are therefore run with Arrow's RE2, which is linear in the text length. Patterns that require
backtracking, for lookarounds or backreferences, run with a fixed timeout per text.
"""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BACKTRACKING_TIMEOUT_SECONDS = 0.1
# The backtracking engine unrolls counted repetitions at compile time, which cannot be interrupted.
MAX_UNROLLED_LENGTH = 2_000_000


def _search_backtracking(texts: pa.Array, pattern: str) -> pa.Array:
    def search_with_timeout(compiled: regex.Pattern, text: str | None) -> bool | None:
        try:
            return (
                None
                if text is None
                else bool(compiled.search(text, timeout=BACKTRACKING_TIMEOUT_SECONDS))
            )
        except (TimeoutError, MemoryError):
            return None

    try:
        repeat_counts = (
            int("".join(digits.split()))
            for digits in regex.findall(r"\{\s*([0-9][0-9\s]*)", pattern)
        )
        if len(pattern) * math.prod(filter(None, repeat_counts)) > MAX_UNROLLED_LENGTH:
            return pa.nulls(len(texts), pa.bool_())
        compiled = regex.compile(pattern, regex.VERSION1)
    except (regex.error, RecursionError, ValueError, KeyError):
        return pa.nulls(len(texts), pa.bool_())
    return pa.array(
        [search_with_timeout(compiled, text) for text in texts.to_pylist()], pa.bool_()
    )


def search_texts(texts: pa.Array, pattern: str) -> pa.Array:
    """Check each text for a match. The result is null if the pattern is invalid or too expensive for that text."""
    # RE2 would treat the character class intersection operator as two literal characters.
    if "&&" in pattern:
        return _search_backtracking(texts, pattern)
    try:
        return pc.match_substring_regex(texts, pattern)
    except pa.ArrowInvalid:
        return _search_backtracking(texts, pattern)


def matches_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Apply `search_texts` with a per-row pattern. Each distinct pattern is compiled once per batch."""

    @arrow_udf("BOOLEAN")
    def match_udf(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        groups = (
            pa.table({"pattern": patterns, "row": np.arange(len(texts))})
            .drop_null()
            .group_by("pattern")
        )
        results = np.full(len(texts), None, object)
        for group in groups.aggregate([("row", "list")]).to_pylist():
            results[group["row_list"]] = search_texts(
                texts.take(group["row_list"]), group["pattern"]
            ).to_pylist()
        return pa.array(results, pa.bool_())

    return match_udf(text, pattern)
