"""Apply project settings and privacy rules at ingestion, so that disallowed data is never stored.

Rows are sanitized before their first write, and rejected rows are not persisted anywhere. The only
streaming state is the breadcrumb and capture ids used for deduplication.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import utc_day
from telemill.operators.errors.events import EVENT_SETTINGS, captures_to_events
from telemill.operators.latency.samples import merge_calls, sample_table, tracked_calls
from telemill.operators.privacy.strict import apply_strict_privacy_to_events
from telemill.operators.settings import (
    FLUSH_SECONDS,
    BREADCRUMBS_ENABLED,
    enabled,
    with_settings,
)
from telemill.operators.traces.export import redact_spans
from telemill.operators.trails.entries import trail_entries
from telemill.plans.columns import aggregate
from telemill.session import cached, resolve_output_dir
from telemill.sources.inputs import read_projects, stream_input
from telemill.sources.schemas import EVENT_TIME_COLUMNS
from telemill.sources.tables import AppendTable, read_table, write_all
from telemill.streaming.runner import deduplicate_stream, start_stream, await_queries


def clean_spans(spans: DataFrame, projects: DataFrame) -> DataFrame:
    """Return spans of projects with tracing enabled, redacting raw SQL and, under strict privacy, the URL."""
    redacted = redact_spans(
        enabled(spans, projects.where("track_tracing"), "strict_privacy")
    )
    return redacted.withColumn("url", expr("IF(strict_privacy, NULL, url)")).drop(
        "strict_privacy"
    )


def clean_breadcrumbs(breadcrumbs: DataFrame, projects: DataFrame) -> DataFrame:
    """Return breadcrumbs and clear markers of projects with breadcrumbs enabled, scrubbing PII if configured."""
    enabled_breadcrumbs = with_settings(
        breadcrumbs, projects.where(BREADCRUMBS_ENABLED), "scrub_pii", how="inner"
    )
    column_to_field = {
        "category": "category",
        "severity": "level",
        "message": "message",
        "data_json": "data",
    }
    cleaned_columns = {
        name: expr(f"IF({name} IS NULL, NULL, entry.{field})")
        for name, field in column_to_field.items()
    }
    return (
        trail_entries(enabled_breadcrumbs)
        .withColumns(cleaned_columns)
        .select(*breadcrumbs.columns)
    )


def clean_captures(captures: DataFrame, projects: DataFrame) -> DataFrame:
    """Convert captures to privacy-safe events, with no breadcrumb trail and only the capture's own user."""
    return apply_strict_privacy_to_events(
        captures_to_events(enabled(captures, projects, *EVENT_SETTINGS)), projects
    )


@dataclass(frozen=True)
class PrivacyRule:
    """A telemetry family's cleaning function, SQL for a cleaned row's main text, and optional deduplication key."""

    clean: Callable[[DataFrame, DataFrame], DataFrame]
    text: str
    copy_id: str | None = None


PRIVACY_RULES = {
    "timings": PrivacyRule(tracked_calls, "transaction_name"),
    "spans": PrivacyRule(clean_spans, "span_name"),
    "breadcrumbs": PrivacyRule(clean_breadcrumbs, "message", copy_id="crumb_id"),
    "error_captures": PrivacyRule(
        clean_captures, "coalesce(message, message_fingerprint)", copy_id="capture_id"
    ),
}


def start_privacy_filter(
    streams: Mapping[str, DataFrame],
    projects: DataFrame,
    out_dir: str,
    every: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
) -> list[StreamingQuery]:
    """Start one query per stream, named as in `PRIVACY_RULES`, that appends cleaned rows to `live/clean/<name>`.

    Timings are also merged into `live/clean/samples`. The merge needs no watermark, so late data is never dropped.
    """
    spark = projects.sparkSession
    samples_table = sample_table(spark, f"{out_dir}/live/clean/samples")

    def start_query(family: str, stream: DataFrame) -> StreamingQuery:
        rule = PRIVACY_RULES[family]
        table = AppendTable(spark, f"{out_dir}/live/clean/{family}", split_by="day")

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            cleaned = rule.clean(batch, projects).withColumn(
                "day", utc_day(EVENT_TIME_COLUMNS[family])
            )
            if family == "timings":
                with cached(cleaned) as calls:
                    # Materialize the cache first, or both writes would read and clean the batch on different executors.
                    calls.count()
                    write_all(
                        {
                            table: calls,
                            samples_table: merge_calls(
                                samples_table, calls, flush_seconds
                            ),
                        },
                        batch_id,
                    )
                return
            previous_folders = table.last_commit().folders
            table.write(cleaned, batch_id)
            if rule.copy_id and table.last_commit().folders == previous_folders:
                # Deduplication state is committed only if the batch is read, which a replayed or empty write may skip.
                batch.count()

        deduplicated = (
            deduplicate_stream(stream, [rule.copy_id]) if rule.copy_id else stream
        )
        return start_stream(
            deduplicated,
            out_dir,
            f"clean_{family}",
            process_batch,
            every=every,
            cache=False,
        )

    return [start_query(family, stream) for family, stream in streams.items()]


def stream_privacy_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    flush_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Store streamed telemetry under each project's settings and privacy rules, and count rows per stored text."""
    output_dir = resolve_output_dir(spark, out_dir)
    streams = {name: stream_input(spark, data_dir, name) for name in PRIVACY_RULES}
    await_queries(
        *start_privacy_filter(
            streams,
            read_projects(spark, data_dir),
            output_dir,
            flush_seconds=flush_seconds,
        )
    )
    stored_texts = [
        read_table(spark, f"{output_dir}/live/clean/{name}").selectExpr(
            f"'{name}' AS family", "project_id", "day", f"{rule.text} AS stored_text"
        )
        for name, rule in PRIVACY_RULES.items()
    ]
    return aggregate(
        reduce(DataFrame.union, stored_texts),
        stored_texts[0].columns,
        "count(*) AS row_count",
    )
