"""Read device report files into the schema of the `report_files` table.

Spark's file sources skip empty files, which crashes often produce, and do not distribute the
listing. Here a custom data source assigns projects to tasks that list their installs, and a shuffle
then distributes the installs, so each folder is listed once regardless of the number of tasks.
Listing and reading are separate steps so that a stream opens only new files.
"""

import itertools
import re
import sys
import time
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, try_validate_utf8, xxhash64
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from telemill.session import configure
from telemill.sources.files import StoragePath

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum time between folder listings, regardless of the stream's trigger interval.
MIN_POLL_SECONDS = 10

_ID_PATTERN = re.compile("-?[0-9]+")
_REPORT_PATH_PATTERN = re.compile(r"pending/[^/]+|pending\.breadcrumbs\.json")
_INSTALLS_SCHEMA = pa.schema({"install": pa.string(), "swept": pa.int64()})
_LISTING_SCHEMA = pa.schema(
    {
        "install": pa.string(),
        "file_path": pa.string(),
        "written": pa.int64(),
        "swept": pa.int64(),
    }
)
_ROWS_PER_BATCH = 10_000


def _now_micros() -> int:
    return time.time_ns() // 1000


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*batch))), schema)


def _ids_in(system: fs.FileSystem, folder: str) -> list[str]:
    entries = system.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry.base_name
        for entry in entries
        if not entry.is_file and _ID_PATTERN.fullmatch(entry.base_name)
    ]


def _iter_report_files(
    install_batches: Iterator[pa.RecordBatch], uri: str, settle_seconds: float
) -> Iterator[tuple]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in install_batches:
        for install, listed_at in zip(
            batch["install"].to_pylist(), batch["swept"].to_pylist()
        ):
            folder = f"{root.rstrip('/')}/{install}"
            for entry in filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True, recursive=True)
            ):
                file_path = entry.path.removeprefix(f"{folder}/")
                if entry.is_file and _REPORT_PATH_PATTERN.fullmatch(file_path):
                    modified_at = entry.mtime_ns // 1000
                    if abs(listed_at - modified_at) >= settle_seconds * 1e6:
                        yield install, file_path, modified_at, listed_at


class _InstallLister:
    """Lists the installs of every project whose name hashes to a given input partition."""

    def __init__(self, options):
        self._uri = options["uri"]
        self._lanes = int(options["lanes"])
        self._swept = 0

    def _sweep(self, swept: int) -> list[InputPartition]:
        return [
            InputPartition((partition_id, swept)) for partition_id in range(self._lanes)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(self._installs(*partition.value), _INSTALLS_SCHEMA)

    def _installs(self, lane: int, swept: int) -> Iterator[tuple]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        root = root.rstrip("/")
        for project_id in _ids_in(filesystem, root):
            if zlib.crc32(project_id.encode()) % self._lanes == lane:
                yield from (
                    (f"{project_id}/{install_id}", swept)
                    for install_id in _ids_in(filesystem, f"{root}/{project_id}")
                )


class _InstallBatchReader(_InstallLister, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self._sweep(_now_micros())


class _InstallStreamReader(_InstallLister, DataSourceStreamReader):
    """Uses the listing time as the offset, not file timestamps, because a device can upload an old file at any time."""

    def initialOffset(self) -> dict:
        return {"swept": 0}

    def latestOffset(self) -> dict:
        if abs(_now_micros() - self._swept) >= MIN_POLL_SECONDS * 1e6:
            self._swept = _now_micros()
        return {"swept": self._swept}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self._sweep(end["swept"])


class ReportFolders(DataSource):
    """Data source that lists the installs with a report folder, once per batch read or streaming micro-batch."""

    @classmethod
    def name(cls) -> str:
        return "telemill_report_folders"

    def schema(self) -> str:
        return "install STRING, swept BIGINT"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _InstallBatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _InstallStreamReader(self.options)


def _list_reports(
    spark: SparkSession, folder: str, streaming: bool, settle_seconds: float = 0
) -> DataFrame:
    root = StoragePath(configure(spark), folder)
    if not root.exists():
        raise FileNotFoundError(f"No folder of reports at {folder}.")
    spark.dataSource.register(ReportFolders)
    reader = (spark.readStream if streaming else spark.read).format(
        ReportFolders.name()
    )
    uri = root.arrow_uri()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    installs_df = reader.load(uri=uri, lanes=num_partitions).repartition(
        num_partitions, "install"
    )
    files_df = installs_df.mapInArrow(
        lambda batches: _to_record_batches(
            _iter_report_files(batches, uri, settle_seconds), _LISTING_SCHEMA
        ),
        from_arrow_schema(_LISTING_SCHEMA),
    )
    return files_df.selectExpr(
        "install",
        "bigint(substring_index(install, '/', 1)) AS project_id",
        "bigint(substring_index(install, '/', -1)) AS install_id",
        "file_path",
        "timestamp_micros(written) AS written_at",
        "timestamp_micros(swept) AS swept_at",
    )


def stream_report_listing(
    spark: SparkSession, folder: str, settle_seconds: float = 0
) -> DataFrame:
    """Return a stream in which each micro-batch lists the files that `read_report_folder` would read.

    `swept_at` is the listing time. If files are written in place, set `settle_seconds` to defer
    recently modified files to a later listing.
    """
    return _list_reports(spark, folder, streaming=True, settle_seconds=settle_seconds)


def read_report_folder(
    spark: SparkSession,
    folder: str,
    *,
    launched_at: datetime,
    environment: str,
    release_version: str | None = None,
    server_name: str | None = None,
) -> DataFrame:
    """Read `<folder>/<project_id>/<install_id>/pending/*` and each `pending.breadcrumbs.json`.

    `folder` must be on a file system that PyArrow reaches from every executor. The keywords describe
    the launch that found the files. A file's id is a hash of its place below `folder`, so it stays
    the same from run to run. An empty file gives an empty text, and one that is not UTF-8 a null.
    """
    listing_df = _list_reports(spark, folder, streaming=False)
    return read_listed_reports(
        listing_df, folder, launched_at, environment, release_version, server_name
    )


def read_listed_reports(
    listing_df: DataFrame,
    folder: str,
    launched_at: datetime | Column,
    environment: str,
    release_version: str | None = None,
    server_name: str | None = None,
) -> DataFrame:
    """Read the listed files as `report_files` rows. Files deleted since the listing have a null `file_text`."""
    spark = listing_df.sparkSession
    uri = StoragePath(spark, folder).arrow_uri()
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files_df = listing_df.repartition(
        num_partitions, "install", "file_path"
    ).mapInArrow(
        lambda batches: _read_file_contents(batches, uri),
        StructType(list(listing_df.schema)).add("content", "binary"),
    )
    return files_df.select(
        xxhash64(concat_ws("/", lit(""), "install", "file_path")).alias("file_id"),
        "project_id",
        "install_id",
        lit(launched_at).alias("launched_at"),
        lit(environment).alias("environment"),
        lit(release_version).cast("string").alias("release_version"),
        lit(server_name).cast("string").alias("server_name"),
        "file_path",
        "written_at",
        try_validate_utf8(col("content").cast("string")).alias("file_text"),
    )


def _read_file_contents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for batch in batches:
        for row_index, path_parts in enumerate(
            zip(batch["install"].to_pylist(), batch["file_path"].to_pylist())
        ):
            try:
                with filesystem.open_input_file(
                    "/".join([root.rstrip("/"), *path_parts])
                ) as file:
                    content = file.read()
            except FileNotFoundError:
                content = None
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
