"""Persist users and breadcrumb trails across incremental loads, so errors can use context from earlier loads.

A `ContextStore` holds the rows that errors depend on and the context resolved for each error so far.
There is no cutoff for late data: a late breadcrumb or sign-in reprocesses only the stored errors it can
affect. The store's contents depend only on the input rows, not on their batching or load order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit, unix_date

from telemill.functions.events import user_or_null
from telemill.functions.times import utc_day
from telemill.operators.trails.attach import attach_recent_breadcrumbs
from telemill.operators.trails.entries import TRAIL_LENGTH, after_last_clear
from telemill.plans.columns import aggregate
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import group_and_sort, preceding
from telemill.plans.ranking import deduplicate_by_id, top_per_group
from telemill.session import run_concurrently, materialize_as_table, resolve_output_dir
from telemill.sources.days import (
    collect_arrival_days,
    arrival_day_predicate,
    collect_distinct_days,
    split_into_commits,
    filter_by_days,
    filter_by_days_of,
)
from telemill.sources.loads import LoadOptions, unseen_input
from telemill.sources.tables import (
    AppendTable,
    StagedWrite,
    KeyedTable,
    Table,
    write_all,
)

# The trail snapshot lags the latest load by this many days. Only older errors read partitions before that cutoff.
SNAPSHOT_LAG_DAYS = 7
# An install's breadcrumbs are processed once per load day in a commit, so backlogs are split into batches.
DAYS_PER_COMMIT = 31

_CRUMB_COLUMNS = (
    "install_id",
    "recorded_at",
    "crumb_id",
    "is_clear",
    "day",
    "load_day",
)
_SWITCH_COLUMNS = ("install_id", "switched_at", "switch_id", "load_day")
_TRAIL_DAY_KEY = ("install_id", "day", "load_day")
_CONTEXT_COLUMNS = (
    "first_switch_id",
    "first_crumb_ids",
    "switch_id",
    "crumb_ids",
    "carried_crumbs",
    "user_since",
    "trail_since",
)
_MIN_EPOCH_DAY = -(2**31)

PrivacyTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ContextUpdate:
    """Pending changes from a load. No table is modified until `writes` is passed to `write_all`.

    `errors` holds the load's errors and the stored errors it corrects. Each has its `switch_id` and
    `crumb_ids`, their `first_` values as of its own load, and an `is_news` flag marking new or changed
    context. `crumbs` and `switches` hold the rows these IDs refer to. `crumbs` still contains duplicates,
    so consumers can filter it before any shuffle. Commit tables derived from the update before
    `writes`, so that retrying an interrupted run detects the same changes.
    """

    errors: DataFrame
    crumbs: DataFrame
    switches: DataFrame
    writes: dict[Table, DataFrame | StagedWrite]


def _with_day_columns(rows: DataFrame, time_col: str) -> DataFrame:
    return rows.withColumns(
        {"day": utc_day(time_col), "load_day": utc_day("received_at")}
    ).drop("received_at")


def _deduplicate_with_days(rows: DataFrame, time_col: str, id_col: str) -> DataFrame:
    return _with_day_columns(deduplicate_by_id(rows, id_col), time_col)


def _stored(
    table: Table, template: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    return (
        table.read(among).select(*template.columns)
        if table.exists()
        else template.limit(0)
    )


def _upsert_rows(rows: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    return rows.unionByName(stored.join(rows, id_col, "left_anti"))


def _attach_recent_as_of_load(
    errors: DataFrame, crumbs: DataFrame, switches: DataFrame, length: int
) -> DataFrame:
    """Apply `attach_recent_breadcrumbs` using only rows from each error's own load or earlier.

    Builds one timeline per install and load. It holds the rows between that load's first and last error,
    plus only the latest `length` breadcrumbs and latest switch before them, selected before the shuffle.
    """
    timeline_key = ["install_id", "known_by"]
    errors = errors.withColumn("known_by", col("load_day"))
    time_bounds = aggregate(
        errors,
        timeline_key,
        "min(occurred_at) AS first_at",
        "max(occurred_at) AS last_at",
    )

    def select_visible_rows(
        rows: DataFrame, time_col: str, id_col: str, lookback_rows: int
    ) -> DataFrame:
        visible = lookup_join(rows, time_bounds, ["install_id"], "inner").where(
            f"load_day <= known_by AND {time_col} <= last_at"
        )
        prior_rows = top_per_group(
            visible.where(f"{time_col} <= first_at"),
            timeline_key,
            [f"{time_col} DESC", f"{id_col} DESC"],
            lookback_rows,
        )
        timeline = prior_rows.drop("rank").union(
            visible.where(f"{time_col} > first_at")
        )
        return materialize_as_table(timeline.drop("first_at", "last_at"))

    task_args = (crumbs, "recorded_at", "crumb_id", length), (
        switches,
        "switched_at",
        "switch_id",
        1,
    )
    visible_crumbs, visible_switches = run_concurrently(
        errors.sparkSession, [partial(select_visible_rows, *args) for args in task_args]
    )
    return attach_recent_breadcrumbs(
        errors,
        visible_crumbs,
        length=length,
        switches=visible_switches,
        by=timeline_key,
    )


def resolve_context(
    errors: DataFrame, crumbs: DataFrame, switches: DataFrame, length: int
) -> DataFrame:
    """Resolve each error's user switch and trail, both from all rows and as of its `load_day`.

    Rows dated before `user_since` and `trail_since` cannot affect the result; null means no lower bound.
    `crumbs` is scanned several times, so it should be read directly from files.
    """
    crumbs = crumbs.select(*_CRUMB_COLUMNS)
    narrow_dfs = (errors, switches.select(*_SWITCH_COLUMNS))
    errors, switches = run_concurrently(
        errors.sparkSession, [partial(materialize_as_table, df) for df in narrow_dfs]
    )
    latest_context = materialize_as_table(
        attach_recent_breadcrumbs(errors, crumbs, length=length, switches=switches)
    )
    has_late_data = f"array_max(recent.load_day) > load_day OR {utc_day.sql('switch.switched_at')} > load_day"
    initial_context = _attach_recent_as_of_load(
        latest_context.where(has_late_data).select(*errors.columns),
        crumbs,
        switches,
        length,
    )
    combined_context = (
        latest_context.join(
            initial_context.selectExpr("capture_id", "struct(recent, switch) AS first"),
            "capture_id",
            "left",
        )
        .withColumn("first", expr("coalesce(first, struct(recent, switch))"))
        .withColumn("trail", after_last_clear("recent"))
    )
    return combined_context.selectExpr(
        *errors.columns,
        "first.switch.switch_id AS first_switch_id",
        f"{after_last_clear.sql('first.recent')}.crumb_id AS first_crumb_ids",
        "switch.switch_id",
        "trail.crumb_id AS crumb_ids",
        "size(filter(trail.load_day, loaded -> loaded < load_day)) AS carried_crumbs",
        f"{utc_day.sql('first.switch.switched_at')} AS user_since",
        f"IF(size(first.recent) = {length}, first.recent[0].day, NULL) AS trail_since",
    )


def _find_trail_days(errors: DataFrame, counts: DataFrame, length: int) -> set[str]:
    """Return the day partitions that may hold the errors' trails, based on `counts` per install, day and load.

    Each error looks back until the preceding full days hold `length` breadcrumbs that had arrived by its
    own load. Duplicate or understated counts are safe: at worst they extend the lookback.
    """
    lookback_key = ["install_id", "error_day", "known_by"]
    error_days = errors.select(*_TRAIL_DAY_KEY).distinct().toDF(*lookback_key)
    candidate_counts = (
        aggregate(counts, _TRAIL_DAY_KEY, "max(crumbs) AS crumbs")
        .join(error_days, "install_id")
        .where("day <= error_day")
    )
    daily_counts = aggregate(
        candidate_counts,
        [*lookback_key, "day"],
        "sum(IF(day < error_day AND load_day <= known_by, crumbs, 0)) AS known",
    )
    newer_count_expr = f"sum(known) OVER (PARTITION BY {', '.join(lookback_key)} ORDER BY day DESC) - known AS nearer"
    return collect_distinct_days(
        daily_counts.selectExpr("day", newer_count_expr).where(f"nearer < {length}")
    )


def user_periods(switches: DataFrame) -> DataFrame:
    """Add `current_until` to each switch: the time of the install's next switch, or null for the latest."""
    with_reverse_keys = switches.selectExpr(
        "*", "~unix_micros(switched_at) AS _age", "~switch_id AS _tie"
    )
    periods = group_and_sort(with_reverse_keys, ["install_id"], ["_age", "_tie"]).scan(
        current_until=preceding("min", "switched_at")
    )
    return periods.rows.drop("_age", "_tie")


class ContextStore:
    """State store for errors, breadcrumbs, user periods and a trail snapshot under one folder.

    Extra input columns are preserved. New breadcrumbs and switches pass through the `protect_`
    functions before they are stored. `trail_length` must not change for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        trail_length: int = TRAIL_LENGTH,
        protect_crumbs: PrivacyTransform = lambda rows: rows,
        protect_switches: PrivacyTransform = lambda rows: rows,
    ):
        self._length = trail_length
        self._protect_crumbs = protect_crumbs
        self._protect_switches = protect_switches
        self._errors = KeyedTable(
            spark, f"{folder}/errors", ["capture_id"], split_by="day"
        )
        self._snapshot = Table(spark, f"{folder}/trail_snapshot")
        self._crumbs = AppendTable(spark, f"{folder}/breadcrumbs", split_by="day")
        self._counts = AppendTable(spark, f"{folder}/breadcrumb_counts")
        self._periods = KeyedTable(spark, f"{folder}/user_periods", ["switch_id"])

    def switches(self) -> DataFrame:
        """Return all stored user switches, with the privacy transform already applied."""
        return self._periods.read()

    def merge(
        self, captures: DataFrame, breadcrumbs: DataFrame, switches: DataFrame
    ) -> ContextUpdate:
        """Compute the pending changes for these rows, deduplicating within the batch and against stored rows."""
        errors = _deduplicate_with_days(captures, "occurred_at", "capture_id")
        crumbs = _deduplicate_with_days(breadcrumbs, "recorded_at", "crumb_id")
        switches = switches.withColumn("load_day", utc_day("switched_at"))
        stored_switches = _stored(self._periods, switches, switches.select("switch_id"))
        new_crumbs = crumbs
        new_switches = switches.join(stored_switches, "switch_id", "left_anti")
        if self._crumbs.exists():
            new_crumbs = crumbs.join(
                filter_by_days_of(self._crumbs.read(), crumbs), "crumb_id", "left_anti"
            )

        pending_errors = errors
        if self._errors.exists():
            affected_errors = self._reopened(new_crumbs, new_switches).select(
                *errors.columns
            )
            pending_errors = materialize_as_table(
                _upsert_rows(errors, affected_errors, "capture_id")
            )
        snapshot_day = self._snapshot_day()
        stored_crumbs = self._crumbs_for(pending_errors, crumbs, snapshot_day)
        all_switches = _upsert_rows(
            switches,
            _stored(self._periods, switches, pending_errors.select("install_id")),
            "switch_id",
        )
        # Deduplicate and apply the privacy transform once; all other breadcrumb state derives from this staged write.
        staged_crumbs = self._crumbs.draft(
            self._protect_crumbs(new_crumbs).select(*crumbs.columns)
        )
        staged_counts = self._counts.draft(
            self._new_counts(staged_crumbs.rows.select(*_TRAIL_DAY_KEY))
        )
        timeline = staged_crumbs.rows
        if self._crumbs.exists():
            timeline = materialize_as_table(
                _upsert_rows(crumbs, stored_crumbs, "crumb_id").select(*_CRUMB_COLUMNS)
            )
        resolved = self._mark_news(
            resolve_context(pending_errors, timeline, all_switches, self._length),
            pending_errors,
        )

        writes = {
            self._errors: resolved.where("is_news").drop("is_news"),
            **self._next_snapshot(staged_crumbs.rows, staged_counts.rows, snapshot_day),
            self._counts: staged_counts,
            self._crumbs: staged_crumbs,
            self._periods: self._changed_periods(self._protect_switches(new_switches)),
        }
        # With no stored errors, every error is new and no filtering is needed.
        if self._errors.exists():
            unchanged_input_errors = resolved.where("NOT is_news").join(
                errors, "capture_id", "left_semi"
            )
            resolved = resolved.where("is_news").unionByName(unchanged_input_errors)
        all_crumbs = _upsert_rows(
            _with_day_columns(breadcrumbs, "recorded_at"), stored_crumbs, "crumb_id"
        )
        return ContextUpdate(resolved, all_crumbs, all_switches, writes)

    def _reopened(self, new_crumbs: DataFrame, new_switches: DataFrame) -> DataFrame:
        """Return the stored errors preceded by a new row, ignoring rows older than their `user_since` or `trail_since`."""
        event_times = new_crumbs.selectExpr(
            "install_id", "false AS is_switch", "day", "recorded_at AS at"
        ).union(
            new_switches.selectExpr("install_id", "true", "load_day", "switched_at")
        )
        earliest_events = materialize_as_table(
            aggregate(
                event_times,
                ["install_id", "is_switch", col("day").alias("news_day")],
                "min(at) AS first_at",
            )
        )
        first_day = earliest_events.selectExpr("min(unix_date(news_day))").first()[0]
        stored_errors = self._errors.read(earliest_events.select("install_id")).where(
            unix_date("day") >= first_day
        )
        is_affected = "first_at <= occurred_at AND coalesce(news_day >= IF(is_switch, user_since, trail_since), true)"
        return deduplicate_by_id(
            lookup_join(stored_errors, earliest_events, ["install_id"], "inner").where(
                is_affected
            ),
            "capture_id",
        )

    def _snapshot_day(self) -> int:
        """Return the snapshot's cutoff as an epoch day. The snapshot covers breadcrumbs recorded before it."""
        row = (
            self._snapshot.read().select("before_day").first()
            if self._snapshot.exists()
            else None
        )
        return row.before_day if row else _MIN_EPOCH_DAY

    def _crumbs_for(
        self, errors: DataFrame, template: DataFrame, snapshot_day: int
    ) -> DataFrame:
        """Read the stored breadcrumbs that may appear in the errors' trails."""
        if not self._crumbs.exists():
            return template.limit(0)
        installs = errors.select("install_id")
        is_recent = unix_date("day") >= snapshot_day
        crumbs = _stored(self._snapshot, template, installs).union(
            _stored(self._crumbs, template, installs).where(is_recent)
        )
        older_errors = errors.where(unix_date(least("day", "load_day")) < snapshot_day)
        if older_errors.isEmpty():
            return crumbs
        installs = older_errors.select("install_id")
        older_crumbs = _stored(self._crumbs, template, installs).where(~is_recent)
        if self._counts.exists():
            older_crumbs = filter_by_days(
                older_crumbs,
                _find_trail_days(
                    older_errors, self._counts.read(installs), self._length
                ),
            )
        return deduplicate_by_id(crumbs.union(older_crumbs), "crumb_id")

    def _new_counts(self, crumbs: DataFrame) -> DataFrame:
        """Count the breadcrumbs not yet counted. Commit the counts first so that every stored day has an entry."""
        uncounted = (
            crumbs
            if self._counts.exists()
            else crumbs.union(_stored(self._crumbs, crumbs))
        )
        return aggregate(uncounted, _TRAIL_DAY_KEY, "count(*) AS crumbs")

    def _next_snapshot(
        self, new_crumbs: DataFrame, counts: DataFrame, snapshot_day: int
    ) -> dict[Table, DataFrame]:
        """Snapshot each install's latest breadcrumbs before the new cutoff, ranking each later load separately."""
        latest_load_day = counts.selectExpr("max(unix_date(load_day))").first()[0]
        if latest_load_day is None:
            return {}
        next_snapshot_day = max(snapshot_day, latest_load_day - SNAPSHOT_LAG_DAYS)
        candidates = (
            _stored(self._crumbs, new_crumbs)
            .where(unix_date("day") >= snapshot_day)
            .union(new_crumbs)
        )
        crumbs = _stored(self._snapshot, new_crumbs).union(
            candidates.where(unix_date("day") < next_snapshot_day)
        )
        if self._snapshot.exists():
            # An interrupted run may have already written these breadcrumbs to the snapshot.
            crumbs = deduplicate_by_id(crumbs, "crumb_id")
        trail_key = [
            "install_id",
            f"greatest(unix_date(load_day), {next_snapshot_day})",
        ]
        newest_first = ["recorded_at DESC", "crumb_id DESC"]
        latest_crumbs = top_per_group(crumbs, trail_key, newest_first, self._length)
        return {
            self._snapshot: latest_crumbs.drop("rank").withColumn(
                "before_day", lit(next_snapshot_day)
            )
        }

    def _changed_periods(self, new_switches: DataFrame) -> DataFrame:
        """Return the periods of the new switches and the stored periods that they close or shorten."""
        installs = new_switches.select("install_id")
        switches = new_switches.unionByName(
            _stored(self._periods, new_switches, installs)
        )
        periods = user_periods(switches.select(*_SWITCH_COLUMNS)).select(
            "switch_id", "current_until"
        )
        changed = lookup_join(
            periods,
            _stored(self._periods, periods, installs),
            periods.columns,
            "left_anti",
        )
        return switches.join(changed, "switch_id")

    def _mark_news(self, resolved: DataFrame, pending_errors: DataFrame) -> DataFrame:
        stored_errors = (
            filter_by_days_of(self._errors.read(), pending_errors)
            if self._errors.exists()
            else resolved.limit(0)
        )
        context_expr = f"struct({', '.join(_CONTEXT_COLUMNS)})"
        joined = resolved.join(
            stored_errors.selectExpr("capture_id", f"{context_expr} AS stored"),
            "capture_id",
            "left",
        )
        return materialize_as_table(
            joined.selectExpr(
                *resolved.columns, f"NOT {context_expr} <=> stored AS is_news"
            )
        )


def _with_users(update: ContextUpdate) -> DataFrame:
    errors = update.errors.where("is_news")
    for prefix in ("first_", ""):
        users = update.switches.selectExpr(
            f"switch_id AS {prefix}switch_id", "new_user"
        )
        errors_with_users = lookup_join(errors, users, [f"{prefix}switch_id"])
        user = user_or_null("coalesce(explicit_user, new_user)")
        errors = errors_with_users.withColumn(f"{prefix}user", user).drop("new_user")
    return errors.drop("explicit_user", "user_since", "trail_since", "is_news")


def load_error_context(
    captures: DataFrame,
    breadcrumbs: DataFrame,
    switches: DataFrame,
    out_dir: str,
    trail_length: int = TRAIL_LENGTH,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> DataFrame:
    """Merge the rows into the store in `context/` in arrival order and return the `error_context` table.

    The table holds each error's `user` and `crumb_ids`, which later loads may correct, and their `first_` values.
    """
    spark = captures.sparkSession
    store = ContextStore(spark, f"{out_dir}/context", trail_length)
    table = KeyedTable(
        spark, f"{out_dir}/error_context", ["capture_id"], split_by="day"
    )
    captures = captures.select(
        "capture_id", "install_id", "occurred_at", "received_at", "explicit_user"
    )
    breadcrumbs = breadcrumbs.select(
        "crumb_id", "install_id", "recorded_at", "received_at", "is_clear"
    )
    arrivals = captures.select("received_at").union(breadcrumbs.select("received_at"))
    for days in split_into_commits(
        collect_arrival_days(arrivals.union(switches.select("switched_at"))),
        days_per_commit,
    ):
        arrival_filter = arrival_day_predicate(days)
        switch_filter = arrival_day_predicate(days, "switched_at")
        if days or not table.exists():
            update = store.merge(
                captures.where(arrival_filter),
                breadcrumbs.where(arrival_filter),
                switches.where(switch_filter),
            )
            write_all({table: _with_users(update), **update.writes})
    return table.read()


def error_context_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trail_length: int = TRAIL_LENGTH,
) -> DataFrame:
    """Incrementally enrich errors with their user and trail, correcting stored errors when late data arrives."""
    output_dir = resolve_output_dir(spark, out_dir)

    def read_new_input(name: str, *together: str):
        return unseen_input(
            spark,
            data_dir,
            name,
            f"{output_dir}/seen_files/context/{name}",
            LoadOptions(),
            together=together,
        )

    with (
        read_new_input("error_captures") as captures,
        read_new_input("breadcrumbs") as breadcrumbs,
        read_new_input("user_switches", "switch_id") as switches,
    ):
        errors = load_error_context(
            captures, breadcrumbs, switches.drop("input_file"), output_dir, trail_length
        )
    return errors.selectExpr(
        "capture_id",
        "install_id",
        "load_day",
        "first_user.id AS first_user_id",
        "first_crumb_ids",
        "user.id AS user_id",
        "crumb_ids",
        "NOT (user.id <=> first_user.id AND crumb_ids = first_crumb_ids) AS revised",
        "carried_crumbs",
    )
