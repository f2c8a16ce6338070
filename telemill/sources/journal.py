"""Exactly-once ingestion of rows that have no unique id and whose duplicates must all be counted.

A journal stores every row that a job has ingested, with its source, its input file and a digest of
the raw row. A source can add only rows and duplicates beyond those already journaled for it. The
job's output tables are recomputed from the journal one full day at a time, so a late-arriving row
lands in the right day, sample and batch, and repeated or interrupted runs are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from telemill.functions.times import utc_day
from telemill.plans.columns import aggregate
from telemill.session import materialize_as_table
from telemill.sources.days import collect_distinct_days, filter_by_days
from telemill.sources.inputs import INPUT_FILE_TYPE
from telemill.sources.loads import LoadOptions
from telemill.sources.tables import DailyTable, write_all

_COPIES_PER_ARRAY = 10_000


def with_row_identity(df: DataFrame, load: LoadOptions) -> DataFrame:
    """Add `source`, `day` and `row_digest` to raw rows, plus a null `input_file` if that column is missing."""
    # xxhash64 skips nulls, so add null flags to distinguish rows like (x, NULL) and (NULL, x).
    hash_args = ", ".join(
        f"`{name}`, `{name}` IS NULL" for name in sorted(df.drop("input_file").columns)
    )
    return df.withColumns(
        {
            "input_file": (
                col("input_file")
                if "input_file" in df.columns
                else lit(None).cast(INPUT_FILE_TYPE)
            ),
            "source": lit(load.source),
            "row_digest": expr(f"xxhash64({hash_args})"),
            "day": utc_day("recorded_at"),
        }
    )


def diff_row_counts(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming minus stored count as `copies` for each distinct row whose counts differ.

    Both inputs need the columns added by `with_row_identity`. Counts are partially aggregated before
    the shuffle, and only the arrival time, digest and file path of stored rows are read.
    """
    key_cols = ["received_at", "row_digest"]
    signed_counts = incoming_df.selectExpr(
        *key_cols, "1L AS copies", "struct(*) AS row"
    ).unionByName(
        stored_df.selectExpr(
            *key_cols, "-1L AS copies", "input_file.path AS stored_from"
        ),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "sum(copies) AS copies",
        "first(row, true) AS row",
        "max(stored_from) AS stored_from",
    )
    return aggregate(signed_counts, key_cols, *agg_exprs).where("copies != 0")


def expand_missing_rows(diff_df: DataFrame) -> DataFrame:
    """Expand a `diff_row_counts` result into the rows to insert, one per missing copy."""
    chunks = diff_df.where("copies > 0").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_ARRAY})) AS done"
    )
    return chunks.selectExpr(
        f"inline(array_repeat(row, int(least(copies - done, {_COPIES_PER_ARRAY}))))"
    )


def _reject_rewritten_files(diff_df: DataFrame) -> None:
    files = aggregate(
        diff_df.selectExpr(
            "IF(copies > 0, row.input_file.path, stored_from) AS path", "copies"
        ),
        ["path"],
        "min(copies) < 0 AND max(copies) > 0 AS corrected",
    )
    if rewritten_file := files.where("corrected AND path IS NOT NULL").first():
        raise ValueError(
            f"{rewritten_file.path} was rewritten, and has other rows in place of stored ones. "
            "Name the days that the input replaces, or another source to add it as it is."
        )


def ingest_entries(
    entries: DataFrame,
    path: str,
    load: LoadOptions,
    derive_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> DataFrame:
    """Append new `entries` to the journal at `path`, recompute the affected days, and return the journal.

    `entries` needs the columns added by `with_row_identity`. `derive_tables` receives all entries of the
    affected days and returns a mapping from each output table's path to its rows. Raises a ValueError,
    without writing anything, if an input file appears to have been rewritten with different rows.
    """
    spark = entries.sparkSession
    journal = DailyTable(spark, path, load.replaced_days)
    if journal.exists():
        arrival_range_exprs = (
            "min(unix_micros(received_at))",
            "max(unix_micros(received_at))",
        )
        incoming_days, min_arrival, max_arrival = entries.selectExpr(
            "CAST(collect_set(day) AS ARRAY<STRING>)", *arrival_range_exprs
        ).first()
        affected_days = {*incoming_days, *load.replaced_days}
        if not affected_days:
            return journal.read()
        stored_df = filter_by_days(journal.read(), affected_days - load.replaced_days)
        overlapping_df = stored_df.where(
            (col("source") == load.source)
            & unix_micros("received_at").between(min_arrival, max_arrival)
        )
        diff_df = materialize_as_table(diff_row_counts(entries, overlapping_df))
        _reject_rewritten_files(diff_df)
        new_entries = expand_missing_rows(diff_df)
        affected_entries = stored_df.unionByName(new_entries)
    else:
        # Derive the output tables from this staged write, so the input is read and filtered only once.
        new_entries = journal.draft(entries)
        affected_days, affected_entries = (
            collect_distinct_days(new_entries) | load.replaced_days,
            new_entries.rows,
        )
    derived_tables = {
        DailyTable(spark, table_path, affected_days): df
        for table_path, df in derive_tables(affected_entries).items()
    }
    write_all(derived_tables | {journal: new_entries})
    return journal.read()
