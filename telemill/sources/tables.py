"""File-based output tables that support safe reruns and reads during writes.

Spark writes each load to its own folder. A small commit file, created last, lists the folders in the
new table snapshot. A job that fails midway is therefore invisible to readers. Writes never overwrite
or delete data: `unused_folders` lists what a storage lifecycle rule may remove. A table supports only
one writer at a time.

    <table>/write=00000002-0-1f3a9c0e/day=2026-03-02/part-....parquet
    <table>/_commits/00000002.json
"""

from __future__ import annotations

import bisect
import itertools
import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from telemill.plans.joins import lookup_join
from telemill.plans.ranking import first_per_group
from telemill.session import run_concurrently
from telemill.sources.files import StoragePath

# In a keyed table, a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Commit 0 represents a table that has never been written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    file_format: str = "parquet"
    key: list[str] = field(default_factory=list)
    last_load: int | None = None

    def includes(self, load_id: int | None) -> bool:
        return (
            load_id is not None
            and self.last_load is not None
            and load_id <= self.last_load
        )


@dataclass(frozen=True)
class StagedWrite:
    """Data written to `folders` but not yet committed. `rows` reads from those folders."""

    rows: DataFrame
    folders: list[str]


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_merge_level(folder: str) -> int:
    return int(folder.split("-")[1])


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"NOT {TOMBSTONE_COLUMN}") if TOMBSTONE_COLUMN in df.columns else df


class Table:
    """A table that is fully replaced by each write.

    With `split_by`, the table is partitioned by that column, and each partition has its own folders.
    With `text`, the only non-partition column is `value`, and rows are stored as text lines.
    """

    key: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        split_by: str | None = None,
        text: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.split_by = split_by
        self.file_format = "text" if text else "parquet"
        self._own_folders: set[str] = set()

    def last_commit(self) -> Commit:
        # Commit numbers are contiguous, so an exponential search finds the latest without listing them all.
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        latest_version = bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )
        return self._commit_at(latest_version)

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def read(
        self, among: DataFrame | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result.

        `among` filters rows with a semi join before any other processing, so its columns must be
        immutable for each key. `partitions`, such as `day=2026-03-02`, prunes all other partitions
        without listing their folders.
        """
        commit = self.last_commit()
        if commit.number == 0:
            raise FileNotFoundError(f"No finished write at {self.path}.")
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]
        return _drop_tombstones(self._read(commit, folders, among)).drop(
            TOMBSTONE_COLUMN
        )

    def write(self, df: DataFrame, load_id: int | None = None) -> Table:
        """Write `df`. Load IDs must increase; a load that is already committed is skipped."""
        write_all({self: df}, load_id)
        return self

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage an expensive `df` before `write_all`, so other tables can be derived from the written files."""
        folders = self._stage(self.last_commit(), df)
        metadata = Commit(schema=df.schema.jsonValue(), file_format=self.file_format)
        return StagedWrite(self._scan(metadata, folders).drop("write"), folders)

    def replace(self, df: DataFrame) -> Table:
        """Replace the entire table with `df`, regardless of this table type's write mode."""
        base_commit = self.last_commit()
        self._commit(base_commit, df, self._stage(base_commit, df))
        return self

    def unused_folders(self) -> list[str]:
        """Return folders that were replaced, or orphaned by an uncommitted write that has been superseded."""
        commit = self.last_commit()
        write_dirs = [
            name
            for name in self._at(".").names()
            if "write=" < name < f"write={commit.number + 1:08d}"
        ]
        existing_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._parts_in(write_dir) or [write_dir]
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(existing_folders - set(commit.folders))
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete unreferenced folders, but only those written by this instance."""
        for folder in self._own_folders - set(self.last_commit().folders):
            self._at(folder).remove()
            self._own_folders.remove(folder)

    def _surviving(self, folders: list[str]) -> list[str]:
        """Return the existing folders to retain in the next commit."""
        return []

    def _after_write(self) -> None:
        """Run maintenance after a write is committed."""

    def _at(self, relative_path: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{relative_path}")

    def _commit_file(self, version: int) -> StoragePath:
        return self._at(f"_commits/{version:08d}.json")

    def _commit_at(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else Commit()
        )

    def _parts_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}" for name in self._at(write_dir).names() if "=" in name
        ]

    def _stage(
        self, base_commit: Commit, df: DataFrame, merge_level: int = 0
    ) -> list[str]:
        write_dir = (
            f"write={base_commit.number + 1:08d}-{merge_level}-{uuid.uuid4().hex[:8]}"
        )
        # Rebalancing keeps the file count per partition low while still splitting skewed partitions across tasks.
        writer = (
            df.hint("rebalance", self.split_by).write.partitionBy(self.split_by)
            if self.split_by
            else df.write
        )
        writer.format(self.file_format).save(f"{self.path}/{write_dir}")
        folders = self._parts_in(write_dir) if self.split_by else [write_dir]
        self._own_folders.update(folders)
        return folders

    def _commit(
        self,
        base_commit: Commit,
        df: DataFrame,
        folders: list[str],
        load_id: int | None = None,
    ) -> None:
        last_load = base_commit.last_load if load_id is None else load_id
        commit = Commit(
            base_commit.number + 1,
            folders,
            df.schema.jsonValue(),
            self.file_format,
            list(self.key),
            last_load,
        )
        self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))

    def _read(
        self, commit: Commit, folders: list[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Read `folders`, deduplicating by key. Only partitions with multiple writes can have duplicates and need a shuffle."""

        def scan_filtered(folders: list[str]) -> DataFrame:
            df = self._scan(commit, folders)
            return (
                df
                if among is None
                else lookup_join(df, among.distinct(), among.columns, "left_semi")
            )

        writes_per_partition = Counter(map(_parse_partition, folders))
        folders_to_dedupe = [
            folder
            for folder in folders
            if commit.key and writes_per_partition[_parse_partition(folder)] > 1
        ]
        df = scan_filtered(sorted(set(folders) - set(folders_to_dedupe)))
        if folders_to_dedupe:
            # Include the partition column in the grouping key so partition pruning still applies.
            partition_col = _parse_partition(folders_to_dedupe[0]).partition("=")[0]
            key = [*commit.key, partition_col] if partition_col else commit.key
            df = df.union(
                first_per_group(scan_filtered(folders_to_dedupe), key, ["write DESC"])
            )
        return df.drop("write")

    def _scan(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add("write", "string")
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, commit.file_format, schema, basePath=self.path
        ).select(*schema.names)


class AppendTable(Table):
    """A table that each write appends to. Pass load IDs to make writes idempotent.

    Tiered compaction keeps streams from accumulating small folders: every `merge_every` writes to a
    partition are merged into one, every `merge_every` of those are merged again, and so on.
    """

    merge_every = 24

    def _surviving(self, folders: list[str]) -> list[str]:
        return folders

    def _after_write(self) -> None:
        for merge_level in itertools.count():
            base_commit = self.last_commit()
            candidates = [
                folder
                for folder in base_commit.folders
                if _parse_merge_level(folder) <= merge_level
            ]
            writes_per_partition = Counter(map(_parse_partition, candidates))
            folders_to_compact = [
                folder
                for folder in candidates
                if writes_per_partition[_parse_partition(folder)] >= self.merge_every
            ]
            if not folders_to_compact:
                return
            retained_folders = [
                folder
                for folder in base_commit.folders
                if folder not in folders_to_compact
            ]
            df = self._read(base_commit, folders_to_compact)
            if set(map(_parse_partition, retained_folders)).isdisjoint(
                map(_parse_partition, folders_to_compact)
            ):
                df = _drop_tombstones(df)
            self._commit(
                base_commit,
                df,
                retained_folders + self._stage(base_commit, df, merge_level + 1),
            )


class DailyTable(AppendTable):
    """A table partitioned by UTC `day`. A write overwrites the partitions in `days` and appends to the others."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days: Collection[str] = (),
        *,
        text: bool = False,
    ):
        super().__init__(spark, path, split_by="day", text=text)
        self._replaced = {f"day={day}" for day in days}

    def days_changed_since(self, version: int) -> set[str]:
        """Return the days that were written or dropped after commit `version`."""
        changed_folders = set(self._commit_at(version).folders) ^ set(
            self.last_commit().folders
        )
        return {folder.rpartition("=")[2] for folder in changed_folders}

    def _surviving(self, folders: list[str]) -> list[str]:
        return [
            folder
            for folder in folders
            if _parse_partition(folder) not in self._replaced
        ]


class KeyedTable(AppendTable):
    """A table with one row per `key`, where each write is an upsert. A key must not move between partitions.

    Uses merge-on-read: writes store only the changed rows, and readers take the latest row for each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        *,
        split_by: str | None = None,
    ):
        super().__init__(spark, path, split_by=split_by)
        self.key = key


def write_all(
    writes: Mapping[Table, DataFrame | StagedWrite], load_id: int | None = None
) -> None:
    """Stage the writes of one run concurrently, then commit them in the given order."""
    spark = next(iter(writes)).spark
    commits = {table: table.last_commit() for table in writes}
    pending_tables = [table for table in writes if not commits[table].includes(load_id)]

    def stage(table: Table) -> tuple[DataFrame, list[str]]:
        write = writes[table]
        return (
            (write.rows, write.folders)
            if isinstance(write, StagedWrite)
            else (write, table._stage(commits[table], write))
        )

    staged = run_concurrently(
        spark, [lambda t=table: stage(t) for table in pending_tables]
    )
    for table, (df, folders) in zip(pending_tables, staged):
        table._commit(
            commits[table],
            df,
            table._surviving(commits[table].folders) + folders,
            load_id,
        )
    for table in pending_tables:
        table._after_write()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read any table that a job has written."""
    return Table(spark, path).read()
