"""Streaming query lifecycle helpers and stateful transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import MINUTE, SECOND, micros_between
from telemill.session import cached, configure

MAX_DELAY = 10 * MINUTE

_DEDUP_SALT_BUCKETS = 64
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def _cached_batch(batch: DataFrame) -> Iterator[DataFrame]:
    # This coalesce merges no partitions. It hides the batch's sort order, which can make caching fail in Spark 4.1.
    with cached(batch.coalesce(2**31 - 1)) as batch_df:
        # State is committed only if the batch is read, and a replayed batch may write nothing.
        batch_df.count()
        yield batch_df


def start_stream(
    stream: DataFrame,
    out_dir: str,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None,
    mode: str = "append",
    lasting_state: bool = True,
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that calls `on_batch(batch_df, batch_id)` for each micro-batch.

    The last batch may be replayed after a restart, so handlers pass the batch id as the `load` of
    their writes to make them idempotent. By default the batch is cached and can be reused freely.
    `lasting_state` indicates state that no watermark evicts. It is kept in RocksDB rather than on
    the heap, unless the session configures a state store provider.

    A handler that reads the batch only once can set `cache=False`. If its stream is stateful, the
    handler must then ensure that every batch is read.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Adaptive execution is disabled for stateful streams, but the handler's joins need it to handle skew.
        with _temporary_conf(batch.sparkSession, _ADAPTIVE_SETTING, "true"):
            with _cached_batch(batch) if cache else nullcontext(batch) as batch_df:
                on_batch(batch_df, batch_id)

    spark = configure(stream.sparkSession)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{out_dir}/checkpoints/{name}"
    )
    with (
        _temporary_conf(
            spark,
            _STATE_STORE_SETTING,
            spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER),
        )
        if lasting_state
        else nullcontext()
    ):
        return writer.trigger(**trigger).foreachBatch(handle_batch).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def multiplex_streams(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two streams as separate struct columns, so that one query's handler receives both in each batch."""
    wrapped_streams = first.selectExpr("struct(*) AS first"), second.selectExpr(
        "struct(*) AS second"
    )
    return DataFrame.unionByName(*wrapped_streams, allowMissingColumns=True)


def demultiplex_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `multiplex_streams` back into its two inputs."""
    return batch.where("first IS NOT NULL").select("first.*"), batch.where(
        "second IS NOT NULL"
    ).select("second.*")


def is_late(event_time: str) -> str:
    """Return a SQL predicate for rows that arrived more than `MAX_DELAY` after their event time."""
    return f"{micros_between.sql(event_time, 'received_at')} > {MAX_DELAY}"


def drop_late_rows(stream: DataFrame, event_time: str, *columns: str) -> DataFrame:
    """Filter out late rows and add a watermark on `event_time` that drops none of the remaining rows.

    One sender whose clock runs ahead would advance an ordinary watermark past all other senders'
    events. Spark uses the minimum of a query's watermarks, so a second watermark on arrival time,
    in a branch that emits no rows, holds it back.
    """
    watermark_delay = f"{MAX_DELAY // SECOND + 1} seconds"
    on_time_rows = (
        stream.where(f"NOT {is_late(event_time)}")
        .select(event_time, *columns)
        .withWatermark(event_time, watermark_delay)
    )
    arrival_times = stream.selectExpr(f"received_at AS {event_time}").withWatermark(
        event_time, watermark_delay
    )
    return on_time_rows.unionByName(
        arrival_times.where(f"{event_time} IS NULL"), allowMissingColumns=True
    )


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. State is retained indefinitely unless a key column has a watermark.

    Streaming deduplication does no partial aggregation before its shuffle. Duplicates are therefore
    dropped within salt buckets first, so that a hot key is spread across many tasks.
    """
    salted = stream.withColumn(
        "_lane", expr(f"spark_partition_id() % {_DEDUP_SALT_BUCKETS}")
    )
    return (
        salted.dropDuplicates([*key, "_lane"]).drop("_lane").dropDuplicates(list(key))
    )
