"""Helpers for reading corpus tables, passing input columns through operators, and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, struct, xxhash64

from telemill.plans.columns import aggregate
from telemill.plans.components import connected_components
from telemill.plans.joins import lookup_join
from telemill.session import configure, materialize_as_table

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session for document workloads, for which the default Arrow batch size is too large."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4m")
    )
    return configure(spark)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `embeddings`, `pages` or `benchmark` table from `data_dir`."""
    return configure_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and read it back.

    Downstream stages never need to recompute it after an executor is lost, so Spark can clean up
    the upstream shuffle files immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of `text` in bytes, used to choose bucket and shard counts."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a hash key that distinguishes documents even when their ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("bigint"), "text").alias("row_key")


def wrap_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, *added_columns: str) -> DataFrame:
    """Select the columns packed by `wrap_row`, followed by `added_columns`, which replace any of the same name."""
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *added_columns
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each `node`'s connected `component`, and that component's minimum `first_id` as `component_id`."""
    components = connected_components(edges)
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    return lookup_join(
        labelled,
        aggregate(labelled, ["component"], "min(first_id) AS component_id"),
        ["component"],
    )
