"""Transform raw error captures into enriched, privacy-safe events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from telemill.functions.events import (
    EVENT_FIELDS,
    build_event_columns,
    frame,
    user_or_null,
)
from telemill.functions.frames import in_app, parse_frames
from telemill.functions.pii import scrub_texts
from telemill.functions.pii_json import object_or_empty
from telemill.functions.statements import failing_statement, mask_sql, sql_objects
from telemill.functions.times import utc_day
from telemill.operators.privacy.strict import (
    hashed_user,
    apply_strict_privacy_to_events,
)
from telemill.operators.settings import (
    BREADCRUMBS_ENABLED,
    STRICT_SETTINGS,
    enabled,
    with_settings,
)
from telemill.operators.trails.attach import attach_trails
from telemill.operators.trails.context import ContextStore
from telemill.operators.trails.entries import TRAIL_LENGTH, trail_entries
from telemill.plans.columns import aggregate, with_columns_no_pushdown
from telemill.plans.joins import lookup_join, bloom_prefilter
from telemill.plans.ranking import deduplicate_by_id, first_per_group
from telemill.session import run_concurrently, materialize_as_table, resolve_output_dir
from telemill.sources.days import filter_by_days_of
from telemill.sources.inputs import read_input, read_projects
from telemill.sources.tables import KeyedTable, write_all

# The platform that the receiving service assigns to captured events.
SDK_NAME = "swift"
EVENT_SETTINGS = (
    "scrub_pii",
    "executable_name",
    "capture_sql_objects",
    "capture_sql_statement",
)

_CRASH_FIELDS = {"signal_number": "INT", "crashed_at": "TIMESTAMP"}
# Columns needed to look up a capture's user and breadcrumb trail.
_CONTEXT_LOOKUP_COLUMNS = (
    "capture_id",
    "install_id",
    "occurred_at",
    "has_own_user",
    "scrub_pii",
    "keeps_trail",
)
# Maps each breadcrumb text column to its field name in a trail entry.
_BREADCRUMB_TEXT_FIELDS = {
    "category": "category",
    "severity": "level",
    "message": "message",
    "data_json": "data",
}


def event_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table of processed events, shared by captured errors and recovered crashes."""
    return KeyedTable(
        spark, f"{out_dir}/events", ["source", "source_id"], split_by="day"
    )


def to_event_rows(events: DataFrame, source: str, id_column: str) -> DataFrame:
    """Conform events to the event table schema, keyed by `source` and `source_id`."""
    input_columns = events.columns
    return events.selectExpr(
        f"'{source}' AS source",
        f"{id_column} AS source_id",
        "project_id",
        "install_id",
        *EVENT_FIELDS,
        *(
            name if name in input_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _CRASH_FIELDS.items()
        ),
        f"{utc_day.sql('occurred_at')} AS day",
    )


def captures_to_events(captures: DataFrame) -> DataFrame:
    """Convert captures to events, scrubbing PII where enabled.

    `captures` must include the `EVENT_SETTINGS` columns. Breadcrumbs and the signed-in user are not attached.
    """
    parsed = with_columns_no_pushdown(
        captures,
        frames=parse_frames("call_stack"),
        masked=mask_sql(
            f"{failing_statement.sql('sql_text', 'message', 'causes')}.statement"
        ),
    )
    with_sql_objects = with_columns_no_pushdown(
        parsed, objects=sql_objects("IF(capture_sql_objects, masked, NULL)")
    )
    text_exprs = {
        "exception_class": "exception_class",
        "message": "coalesce(message, '')",
        "environment": "environment",
        "release": "release_version",
        "server_name": "server_name",
        "sql_statement": "IF(capture_sql_statement, masked, NULL)",
    }
    array_exprs = {
        "texts": f"array({', '.join(text_exprs.values())})",
        "images": "frames.image",
        "symbols": "frames.symbol",
        "procedures": "objects.procedures",
        "relations": "objects.relations",
    }
    # Apply a single scrubbing expression to all text fields to keep the query plan small.
    scrub_lambda = f"list -> IF(scrub_pii, {scrub_texts.sql('list')}, list)"
    scrubbed = with_columns_no_pushdown(
        with_sql_objects,
        lists=expr(
            f"transform(array({', '.join(array_exprs.values())}), {scrub_lambda})"
        ),
        clean_context=object_or_empty("context_json", "scrub_pii"),
    ).selectExpr(
        "*", *(f"lists[{index}] AS {name}" for index, name in enumerate(array_exprs))
    )
    backtrace_entry = frame.sql(
        "images[i]", "symbols[i]", in_app.sql("parsed.image", "executable_name")
    )
    return scrubbed.selectExpr(
        "capture_id",
        "project_id",
        "install_id",
        *build_event_columns(
            **{name: f"texts[{index}]" for index, name in enumerate(text_exprs)},
            backtrace=f"transform(frames, (parsed, i) -> {backtrace_entry})",
            occurred_at="occurred_at",
            context="clean_context",
            tags="'{}'",
            sdk_name=f"'{SDK_NAME}'",
            sql_objects="""IF(objects.operation IS NOT NULL OR size(procedures) > 0 OR size(relations) > 0,
                struct(objects.operation, procedures, relations), NULL)""",
            user=user_or_null.sql("explicit_user"),
            trace_id="trace_id",
        ),
    )


def _build_breadcrumb_trails(
    context_lookup: DataFrame, breadcrumbs: DataFrame
) -> DataFrame:
    """Resolve each capture's `crumb_ids` to an ordered `breadcrumbs` array.

    Only breadcrumbs referenced by a trail are scrubbed, and each is scrubbed only once.
    """
    crumb_key = ["crumb_id", "asks_scrub"]
    trail_positions = context_lookup.where("keeps_trail").selectExpr(
        "capture_id",
        "scrub_pii AS asks_scrub",
        "posexplode(crumb_ids) AS (position, crumb_id)",
    )
    candidate_crumbs = bloom_prefilter(
        breadcrumbs.select(
            "crumb_id", "recorded_at", "is_scrubbed", *_BREADCRUMB_TEXT_FIELDS
        ),
        trail_positions,
        "crumb_id",
    )
    # Fix the partition count: scrubbing is expensive per byte, and AQE would coalesce small partitions into one task.
    num_partitions = int(
        context_lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    referenced_crumbs = candidate_crumbs.repartition(num_partitions, "crumb_id").join(
        trail_positions.select(*crumb_key).distinct(), "crumb_id"
    )
    unique_crumbs = first_per_group(referenced_crumbs, crumb_key, crumb_key)
    scrubbed = trail_entries(
        unique_crumbs.selectExpr("*", "asks_scrub AND NOT is_scrubbed AS scrub_pii")
    )
    # Repartition first: a trail's entries are spread across tasks, so map-side aggregation would only add a sort.
    entries = lookup_join(
        trail_positions, scrubbed.select(*crumb_key, "entry"), crumb_key, "inner"
    ).repartition("capture_id")
    return aggregate(
        entries,
        ["capture_id"],
        "sort_array(collect_list(struct(position, entry))).entry AS breadcrumbs",
    )


def _attach_user_and_breadcrumbs(
    base_events: DataFrame,
    context_lookup: DataFrame,
    breadcrumbs: DataFrame,
    switches: DataFrame,
    projects: DataFrame,
) -> DataFrame:
    """Enrich events with the user and breadcrumbs referenced in `context_lookup`, subject to privacy settings."""
    users = lookup_join(
        context_lookup, switches.select("switch_id", "new_user"), ["switch_id"]
    )
    trails = _build_breadcrumb_trails(context_lookup, breadcrumbs)
    capture_context = users.select("capture_id", "has_own_user", "new_user").join(
        trails, "capture_id", "left"
    )
    events = with_settings(
        base_events.drop("breadcrumbs").join(capture_context, "capture_id"),
        projects,
        *STRICT_SETTINGS,
    )
    user_expr = f"""CASE WHEN has_own_user THEN user WHEN strict_privacy THEN {hashed_user.sql("new_user", "user_key_pads")}
        ELSE {user_or_null.sql("new_user")} END"""
    context_columns = {
        "user": expr(user_expr),
        "breadcrumbs": expr("IF(strict_privacy, NULL, breadcrumbs)"),
    }
    return events.withColumns(context_columns).select(*base_events.columns)


def _select_accepted_captures(captures: DataFrame, projects: DataFrame) -> DataFrame:
    accepted = enabled(
        captures, projects, *EVENT_SETTINGS, f"{BREADCRUMBS_ENABLED} AS keeps_trail"
    )
    return accepted.selectExpr("*", "explicit_user IS NOT NULL AS has_own_user")


def _build_deduplicated_events(accepted: DataFrame, projects: DataFrame) -> DataFrame:
    """Build one event per capture, applying privacy rules before deduplication to avoid shuffling raw stacks and text."""
    return deduplicate_by_id(
        apply_strict_privacy_to_events(captures_to_events(accepted), projects),
        "capture_id",
    )


def _build_context_lookup(
    accepted: DataFrame, breadcrumbs: DataFrame, switches: DataFrame, trail_length: int
) -> DataFrame:
    errors = accepted.select(*_CONTEXT_LOOKUP_COLUMNS).distinct()
    crumbs = breadcrumbs.select(
        "install_id", "recorded_at", "crumb_id", "is_clear"
    ).distinct()
    errors_with_trails = attach_trails(
        errors, crumbs, length=trail_length, switches=switches
    )
    return materialize_as_table(
        errors_with_trails.selectExpr(
            *_CONTEXT_LOOKUP_COLUMNS, "switch.switch_id", "trail.crumb_id AS crumb_ids"
        )
    )


def build_events(
    captures: DataFrame,
    projects: DataFrame,
    breadcrumbs: DataFrame,
    switches: DataFrame,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Build one event per capture from an enabled environment, applying its project's settings.

    Step order matters. Scrubbing skips the trace ID and the user, who is meant to be identifiable.
    Strict privacy is applied last so that the fingerprint is computed from the scrubbed message.
    User switch and breadcrumb IDs are resolved in a single pass over narrow rows. User details and
    breadcrumb text are joined in afterwards, so they are never written to the shared directory.
    """
    accepted = _select_accepted_captures(captures, projects)
    # Analyzing the scrubbing expressions takes seconds on the driver, so the executors build the lookup meanwhile.
    build_lookup = partial(
        _build_context_lookup, accepted, breadcrumbs, switches, trail_length
    )
    base_events, context_lookup = run_concurrently(
        captures.sparkSession,
        [partial(_build_deduplicated_events, accepted, projects), build_lookup],
    )
    return _attach_user_and_breadcrumbs(
        base_events,
        context_lookup,
        breadcrumbs.withColumn("is_scrubbed", lit(False)),
        switches,
        projects,
    )


def _protect_crumbs(projects: DataFrame, crumbs: DataFrame) -> DataFrame:
    """Sanitize breadcrumbs for storage: scrub PII where enabled, and null out text where breadcrumbs are disabled."""
    crumbs_with_settings = with_settings(
        crumbs, projects, f"{BREADCRUMBS_ENABLED} AS keeps", "scrub_pii"
    ).fillna(False, ["scrub_pii"])
    masked_crumbs = crumbs_with_settings.withColumns(
        {name: expr(f"IF(keeps, {name}, NULL)") for name in _BREADCRUMB_TEXT_FIELDS}
    )
    text_columns = {
        name: col(f"entry.{field}") for name, field in _BREADCRUMB_TEXT_FIELDS.items()
    }
    return trail_entries(masked_crumbs).withColumns(
        text_columns | {"is_scrubbed": col("scrub_pii")}
    )


def _protect_switches(projects: DataFrame, switches: DataFrame) -> DataFrame:
    """Pseudonymize `new_user` for projects with strict privacy enabled."""
    user_column = expr(
        f"IF(strict_privacy, {hashed_user.sql('new_user', 'user_key_pads')}, new_user)"
    )
    return (
        with_settings(switches, projects, *STRICT_SETTINGS)
        .withColumn("new_user", user_column)
        .select(*switches.columns)
    )


def read_captured_events(table: KeyedTable) -> DataFrame:
    """Read the events in the `event_table` that originate from captures, keyed by `capture_id`."""
    return (
        table.read()
        .where("source = 'capture'")
        .drop("source")
        .withColumnRenamed("source_id", "capture_id")
    )


def load_events(
    captures: DataFrame,
    projects: DataFrame,
    breadcrumbs: DataFrame,
    switches: DataFrame,
    out_dir: str,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Upsert events equivalent to those of `build_events`, using user switches and breadcrumbs from all loads so far.

    This state is persisted in `event_context/`, scrubbed and pseudonymized according to project settings.
    Existing events are updated when late-arriving rows change their user or trail. Returns all captured events.
    """
    spark = captures.sparkSession
    accepted = _select_accepted_captures(captures, projects)
    sanitizers = partial(_protect_crumbs, projects), partial(
        _protect_switches, projects
    )
    context_update = ContextStore(
        spark, f"{out_dir}/event_context", trail_length, *sanitizers
    ).merge(
        accepted.select(*_CONTEXT_LOOKUP_COLUMNS, "received_at"),
        breadcrumbs.withColumn("is_scrubbed", lit(False)),
        switches,
    )
    table = event_table(spark, out_dir)
    base_events = _build_deduplicated_events(accepted, projects)
    if table.exists():
        corrected_errors = context_update.errors.join(
            accepted, "capture_id", "left_anti"
        )
        keys = corrected_errors.selectExpr(
            "'capture' AS source", "capture_id AS source_id"
        )
        existing_events = apply_strict_privacy_to_events(
            filter_by_days_of(table.read(keys), corrected_errors), projects
        )
        base_events = base_events.union(
            existing_events.withColumnRenamed("source_id", "capture_id").select(
                *base_events.columns
            )
        )
    events = _attach_user_and_breadcrumbs(
        base_events,
        context_update.errors,
        context_update.crumbs,
        context_update.switches,
        projects,
    )
    write_all(
        {table: to_event_rows(events, "capture", "capture_id"), **context_update.writes}
    )
    return read_captured_events(table)


def error_event_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Build events from captures, write them to the event table, and return a summary of each.

    Runs with the same `out_dir` share user and breadcrumb state. Without `out_dir`, no state is persisted.
    """
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    projects = read_projects(spark, data_dir)
    context_dfs = read_input(spark, data_dir, "breadcrumbs"), read_input(
        spark, data_dir, "user_switches"
    )
    if out_dir:
        events = load_events(captures, projects, *context_dfs, out_dir, trail_length)
    else:
        event_rows = to_event_rows(
            build_events(captures, projects, *context_dfs, trail_length),
            "capture",
            "capture_id",
        )
        events = read_captured_events(
            event_table(spark, resolve_output_dir(spark, None)).write(event_rows)
        )
    return events.selectExpr(
        "capture_id",
        "project_id",
        "occurred_at",
        "exception_class",
        "message",
        "message_fingerprint",
        "size(backtrace.in_app) AS frame_count",
        "coalesce(array_size(breadcrumbs.timestamp), 0) AS crumb_count",
        "sql_statement",
        "coalesce(sql_objects.relations, array()) AS relations",
        "user.id AS user_id",
        "user.email AS user_email",
        "trace_id",
    )
