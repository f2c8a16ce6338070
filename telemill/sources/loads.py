"""Incremental loading: select the input files that no earlier run has processed.

This is only an optimization. Deduplication happens at row level, as in `journal`, so a file that
is renamed, compacted or backdated is read again but adds no rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from telemill.plans.joins import lookup_join
from telemill.session import materialize_as_table
from telemill.sources.days import collect_arrival_days, arrival_day_predicate
from telemill.sources.inputs import list_input_files, read_input
from telemill.sources.tables import KeyedTable

DEFAULT_SOURCE = "default"

# File pruning needs literal predicates, so the scan filters on the new paths' hash buckets: at most this many.
_FILE_BUCKETS = 1 << 14
_FILE_BUCKET_EXPR = f"pmod(xxhash64(input_file.path), {_FILE_BUCKETS})"


@dataclass(frozen=True)
class LoadOptions:
    """Caller-supplied options that describe a run's input.

    Rows redelivered by the same `source` are deduplicated regardless of file name; identical rows from
    different sources are all kept. `days` are the UTC days that the input fully covers and overwrites.
    """

    source: str = DEFAULT_SOURCE
    days: Collection[date] = ()

    @property
    def replaced_days(self) -> set[str]:
        return {str(day) for day in self.days}


@contextmanager
def unseen_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    record: str,
    load: LoadOptions,
    *,
    settings: object = None,
    together: Sequence[str] = (),
    spread: bool = False,
) -> Iterator[DataFrame]:
    """Yield the rows of an input table that a job needs to process, each with its `input_file`.

    These are the rows of files that the manifest table at `record` does not list for the same source and
    `settings`. Rows from other files are included if they arrived on the same days, since they may be
    duplicates, or, when `together` is given, if they match on those columns instead. A load that overwrites
    days yields all rows. Files are marked as processed only after the `with` block succeeds.
    """
    manifest = KeyedTable(spark, record, ["input_file", "source"])
    run_metadata = {"source": lit(load.source), "settings": lit(repr(settings))}
    files = list_input_files(spark, data_dir, name).withColumns(run_metadata)
    input_df = read_input(spark, data_dir, name, spread=spread, with_file=True)
    if not manifest.exists():
        yield input_df
        manifest.write(files)
        return

    files = materialize_as_table(
        files.join(manifest.read(), files.columns, "left_anti")
    )
    file_buckets = [
        bucket for (bucket,) in files.selectExpr(_FILE_BUCKET_EXPR).distinct().collect()
    ]
    unprocessed_df = input_df.where(expr(_FILE_BUCKET_EXPR).isin(file_buckets)).join(
        files, "input_file", "left_semi"
    )
    if load.days:
        yield input_df
    elif together:
        yield lookup_join(
            input_df, unprocessed_df.select(*together).distinct(), together, "left_semi"
        )
    else:
        yield input_df.where(
            arrival_day_predicate(collect_arrival_days(unprocessed_df))
        )
    if file_buckets:
        manifest.write(files)


def compute_input_version(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> int:
    """Return a fingerprint that changes when any file of the named tables is added, modified or removed."""
    files = reduce(
        DataFrame.union, (list_input_files(spark, data_dir, name) for name in names)
    )
    return files.selectExpr("coalesce(bit_xor(xxhash64(input_file)), 0)").first()[0]
