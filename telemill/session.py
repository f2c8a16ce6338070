"""Spark session configuration, the shared working directory, and checkpointing and caching helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # Clients send duplicate JSON keys. Keep the last value; Spark would otherwise reject the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Lookup joins rely on adaptive query execution to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Defaults, applied only if the session does not already set them.
PREFERRED_SETTINGS = {
    # Telemetry compresses well and is costly per row, so even a small shuffle partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Building ICU's case mapping tables blocks all tasks on each new executor for about ten seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}
_CONFIGURED_SETTING = "spark.telemill.configured"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the library depends on, once per session. The readers in `sources` call this."""
    if spark.conf.get(_CONFIGURED_SETTING, None):
        return spark
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    # Streaming state is kept per shuffle partition, and Spark's default of 200 is far too many for one machine.
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        PREFERRED_SETTINGS | (local_settings if _is_local(spark) else {})
    ).items():
        spark.conf.set(name, spark.conf.get(name, value))
    spark.conf.set(_CONFIGURED_SETTING, "true")
    return spark


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("telemill").config(map=settings or {})
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="telemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path in the shared directory for temporary output."""
    return out_dir or f"{get_shared_dir(spark)}/telemill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but as Parquet: slower to start, but enables size statistics and column pruning."""
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, e.g. while writing several tables from them."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. All of them finish before any failure is raised."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
