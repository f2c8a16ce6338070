"""Readers for the raw telemetry tables, which are stored in one directory as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemill.plans.columns import with_columns_no_pushdown
from telemill.session import run_concurrently, configure
from telemill.sources.files import StoragePath
from telemill.sources.json_lines import (
    NO_FILE_AGE_LIMIT,
    line_fault,
    read_lines,
    typed_line,
)
from telemill.sources.schemas import INPUT_SCHEMAS

MAX_BROADCAST_SETTINGS_BYTES = 16 << 20
# Below this range, repartitioning costs more than it saves; above it, files already split well.
REPARTITION_BYTES_RANGE = range(512 << 10, 256 << 20)
INPUT_FILE_TYPE = "STRUCT<path: STRING, size: BIGINT, modified_at: TIMESTAMP>"

_INPUT_FILE_EXPR = """struct(_metadata.file_path AS path, _metadata.file_size AS size,
    _metadata.file_modification_time AS modified_at) AS input_file"""


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    spread: bool = False,
    with_file: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, adding an `input_file` column if `with_file` is set.

    `spread` is for jobs that do heavy work per row: a small table with fewer files than there
    are cores is repartitioned to one partition per core. Large tables are never repartitioned.
    """
    df = (
        configure(spark).read.schema(INPUT_SCHEMAS[name]).parquet(_path(data_dir, name))
    )
    if with_file:
        df = df.selectExpr("*", _INPUT_FILE_EXPR)
    if spread:
        table_path = StoragePath(spark, _path(data_dir, name))
        num_cores = spark.sparkContext.defaultParallelism
        if (
            table_path.size() in REPARTITION_BYTES_RANGE
            and table_path.file_count() < num_cores
        ):
            return df.repartition(num_cores)
    return df


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return one row per `input_file` of a table, without opening any file."""
    return (
        configure(spark)
        .read.format("binaryFile")
        .load(_path(data_dir, name))
        .selectExpr(_INPUT_FILE_EXPR)
    )


def read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the project settings, with a broadcast hint if their size on disk allows it."""
    projects = read_input(spark, data_dir, "projects")
    can_broadcast = (
        StoragePath(spark, _path(data_dir, "projects")).size()
        <= MAX_BROADCAST_SETTINGS_BYTES
    )
    return projects.hint("broadcast") if can_broadcast else projects


def stream_folder(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    skip_broken: bool = False,
) -> DataFrame:
    """Stream the Parquet or JSON Lines files that a collector writes to `folder`, using the schema of table `name`.

    A line that is not a JSON object fails the stream with an error naming its file. `skip_broken` is for
    callers that store malformed lines themselves, as `streaming.folders.stream_json_lines` does.
    """
    reader = configure(spark).readStream.options(**NO_FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format != "json":
        return reader.schema(INPUT_SCHEMAS[name]).format(file_format).load(folder)
    on_malformed_expr = (
        "false"
        if skip_broken
        else "raise_error(concat('A line of ', file_name, ' is not a JSON object.'))"
    )
    valid_lines = read_lines(reader, folder).where(
        f"IF({line_fault.sql('line')} IS NULL, true, {on_malformed_expr})"
    )
    parsed_df = with_columns_no_pushdown(
        valid_lines, row=typed_line("line", schema=INPUT_SCHEMAS[name])
    )
    return parsed_df.select("row.*").drop("mistyped_line")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table. Existing files form the first micro-batch, and new files follow as they are added."""
    # The streaming file source accepts a single file only as a glob.
    return stream_folder(spark, _path(data_dir, f"{{{name}}}"), name)


def validate_input_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Raise a ValueError that lists every declared column that is missing or has the wrong type."""

    def find_mismatches(name: str) -> list[str]:
        actual_types = dict(spark.read.parquet(_path(data_dir, name)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(INPUT_SCHEMAS[name])
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected}"
            for column, expected in expected_types.items()
            if actual_types.get(column) != expected
        ]

    mismatches = run_concurrently(
        spark, [lambda name=name: find_mismatches(name) for name in names]
    )
    if any(mismatches):
        raise ValueError(
            "Input does not match its schema: " + "; ".join(sum(mismatches, []))
        )
