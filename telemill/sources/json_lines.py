"""Read JSON Lines files while tracking each line's origin and preserving malformed lines.

Spark's JSON reader skips blank lines, accepts trailing text after an object, and turns a truncated
line into a row of nulls. This module reads files as text instead and validates each line strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from telemill.functions.json_values import parse_object
from telemill.functions.rule import rule
from telemill.plans.columns import aggregate

# By default, Spark's streaming file source ignores files more than a week older than the newest one.
NO_FILE_AGE_LIMIT = {"maxFileAge": "1000000d"}


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each `line` of the files under `folder`, with its `file_name`, `file_size`, `modified_at` and `block`.

    Large files are split into blocks and read in parallel. Names that start with `.` or `_` are ignored,
    so a file can be written under such a name and renamed when it is complete.
    """
    return (
        reader.options(recursiveFileLookup=True, lineSep="\n", **NO_FILE_AGE_LIMIT)
        .text(folder)
        .selectExpr(
            "value AS line",
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time AS modified_at",
            "_metadata.file_block_start AS block",
        )
    )


@rule
def line_fault(line: str) -> str:
    """Return the reason a line is malformed, or null if it is exactly one JSON object."""
    return f"""CASE WHEN NOT is_valid_utf8({line}) THEN 'not_utf8'
        WHEN {parse_object.sql(line)} IS NULL THEN 'not_a_json_object' END"""


@rule
def typed_line(line: str, *, schema: str) -> str:
    """Parse a JSON object into a struct with the given schema. Timestamps without a time zone are read as UTC.

    A field with a type mismatch becomes null, and the raw line is then kept in `mistyped_line`.
    """
    options = "map('timeZone', 'UTC', 'columnNameOfCorruptRecord', 'mistyped_line')"
    return f"from_json({line}, '{schema}, mistyped_line STRING', {options})"


def select_malformed_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the lines with a non-null `reason`, including `extra_cols`. Invalid UTF-8 is preserved in `raw_bytes`."""
    content_exprs = (
        "make_valid_utf8(line) AS line",
        "IF(is_valid_utf8(line), NULL, binary(line)) AS raw_bytes",
    )
    return lines.where("reason IS NOT NULL").selectExpr(
        "file_name", *content_exprs, "reason", *extra_cols
    )


def with_serials(lines: DataFrame) -> DataFrame:
    """Add a `serial` that is consecutive within each block. `lines` must come directly from `read_lines`."""
    return lines.selectExpr("*", "monotonically_increasing_id() AS serial")


def compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the `shift` per `file_name` and `block` that converts a stored `serial` to a 1-based line number."""
    block_stats = aggregate(
        lines, ["file_name", "block"], "count(*) AS lines", "min(serial) AS first"
    )
    running_total_expr = "sum(lines) OVER (PARTITION BY file_name ORDER BY block)"
    return block_stats.selectExpr(
        "file_name", "block", f"{running_total_expr} - lines - first + 1 AS shift"
    )


@rule
def file_digest(line: str, line_number: str, file_size: str) -> str:
    """Aggregate a file's lines into a content digest. It is built from sums, so no task needs to see every line."""
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {line_number}, {line}) AS DECIMAL(28, 0)))"
        for seed in (1, 2)
    )
    return f"sha2(concat_ws(' ', max({file_size}), {', '.join(hash_sums)}), 256)"
