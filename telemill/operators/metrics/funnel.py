"""Session funnel analysis over an ordered list of business metrics, split by whether a fault occurred."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, posexplode

from telemill.functions.numbers import metric_value
from telemill.functions.times import SECOND, period_number
from telemill.operators.errors.sessions import SESSION_TIMEOUT, read_sessions
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.session import materialize_as_table
from telemill.sources.inputs import read_input

FUNNEL_STAGES = ("screen_view", "item_added", "order_total")

_COHORT_KEY = ["project_id", "had_fault"]
_SESSION_KEY = [*_COHORT_KEY, "install_id", "started_at"]


def _join_session_metrics(
    sessions: DataFrame, captures: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Return the distinct timestamps of each session's stage metrics.

    Time slots are as long as the session timeout, so two sessions of an install never share one.
    Metrics can therefore be matched to sessions with an equi-join on the slot.
    """
    start_slot, end_slot, slot = (
        period_number.sql(c, length=SESSION_TIMEOUT)
        for c in ("started_at", "ended_at", "recorded_at")
    )
    session_slots = sessions.selectExpr(
        *_SESSION_KEY, f"explode(sequence({start_slot}, {end_slot})) AS slot"
    )
    valid = captures.where(col("metric_name").isin(*stages)).where(
        metric_value("value_text").isNotNull()
    )
    metrics = valid.selectExpr(
        "project_id", "install_id", f"{slot} AS slot", "metric_name", "recorded_at"
    ).distinct()
    joined = lookup_join(
        metrics, session_slots, ["project_id", "install_id", "slot"], "inner"
    )
    return joined.selectExpr(
        *_SESSION_KEY, "metric_name", "unix_micros(recorded_at) AS at"
    )


def _iter_sessions_by_stage(
    metrics: DataFrame, stages: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the sessions that reach each stage and when. Using `min` allows partial aggregation before the shuffle."""
    reached = None
    for stage, metric_name in enumerate(stages, 1):
        stage_events = metrics.where(col("metric_name") == metric_name)
        if reached is None:
            stage_events = stage_events.withColumn("entered_at", col("at"))
        else:
            stage_events = lookup_join(
                stage_events, reached, _SESSION_KEY, "inner"
            ).where("at > reached_at")
        first_events = aggregate(
            stage_events,
            _SESSION_KEY,
            "min(entered_at) AS entered_at",
            "min(at) AS reached_at",
        )
        reached = materialize_as_table(first_events)
        yield reached.withColumn("stage", lit(stage))


def compute_funnel(
    sessions: DataFrame, captures: DataFrame, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Count the sessions that reach each stage, per project and by whether they had an error or crash.

    A session reaches a stage at its first valid metric of that name strictly after the previous stage.
    The same metric name may be used for multiple stages.
    """
    sessions = materialize_as_table(
        sessions.withColumn("had_fault", expr("error_count + crash_count > 0")).select(
            *_SESSION_KEY, "ended_at"
        )
    )
    exploded_stages = posexplode(array(*map(lit, stages)).cast("ARRAY<STRING>")).alias(
        "index", "metric_name"
    )
    cohort_stages = aggregate(
        sessions, _COHORT_KEY, "count(*) AS session_count"
    ).select("*", exploded_stages)
    empty_df = sessions.limit(0).selectExpr(
        *_SESSION_KEY, "0L AS entered_at", "0L AS reached_at", "0 AS stage"
    )
    metrics = materialize_as_table(_join_session_metrics(sessions, captures, stages))
    stage_stats = aggregate(
        reduce(
            DataFrame.unionByName, _iter_sessions_by_stage(metrics, stages), empty_df
        ),
        [*_COHORT_KEY, "stage"],
        "count(*) AS reached_count",
        f"avg(reached_at - entered_at) / {SECOND} AS mean_seconds",
    )
    previous_count = f"coalesce(lag(reached_count) OVER (PARTITION BY {', '.join(_COHORT_KEY)} ORDER BY stage), session_count)"
    return (
        cohort_stages.withColumn("stage", col("index") + 1)
        .join(stage_stats, [*_COHORT_KEY, "stage"], "left")
        .fillna(0, ["reached_count"])
        .withColumn("conversion", expr(f"try_divide(reached_count, {previous_count})"))
        .select(
            *_COHORT_KEY,
            "stage",
            "metric_name",
            "session_count",
            "reached_count",
            "conversion",
            "mean_seconds",
        )
    )


def metric_funnel(
    spark: SparkSession, data_dir: str, stages: Sequence[str] = FUNNEL_STAGES
) -> DataFrame:
    """Report drop-off along a funnel of business metrics, for sessions with and without errors or crashes."""
    return compute_funnel(
        read_sessions(spark, data_dir),
        read_input(spark, data_dir, "metric_captures"),
        stages,
    )
