"""Incrementally update the issue table from daily loads, recording each load's changes in a ledger."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_date

from telemill.functions.times import utc_day
from telemill.operators.errors.issues import ISSUE_KEY, build_issue_events
from telemill.plans.columns import aggregate
from telemill.plans.ranking import first_per_group
from telemill.session import materialize, resolve_output_dir
from telemill.sources.days import (
    collect_arrival_days,
    arrival_day_predicate,
    split_into_commits,
)
from telemill.sources.inputs import read_input
from telemill.sources.tables import AppendTable, KeyedTable, Table, write_all

# Order-independent checksum that identifies a set of captures.
_CHECKSUM_EXPR = "bit_xor(xxhash64(capture_id)) AS checksum"
_LOAD_KEY = ["project_id", "load_day"]


def _merge_daily_loads(daily_loads: DataFrame, prior_totals: DataFrame) -> DataFrame:
    """Compute each issue's running totals after each load, along with its `first_seen` before that load."""
    history = daily_loads.unionByName(prior_totals, allowMissingColumns=True)
    window_prefix = f"PARTITION BY {', '.join(ISSUE_KEY)} ORDER BY load_day NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return history.selectExpr(
        *ISSUE_KEY,
        "load_day",
        "checksum",
        "event_count AS events_loaded",
        "first_seen AS first_loaded",
        f"min(first_seen) OVER ({window_prefix} 1 PRECEDING) AS first_seen_before",
        f"sum(event_count) OVER ({window_prefix} CURRENT ROW) AS event_count",
        f"min(first_seen) OVER ({window_prefix} CURRENT ROW) AS first_seen",
        f"max(last_seen) OVER ({window_prefix} CURRENT ROW) AS last_seen",
    ).where("load_day IS NOT NULL")


def _build_ledger_rows(merged: DataFrame, prior_ledger: DataFrame | None) -> DataFrame:
    changes = aggregate(
        merged,
        ["project_id", "load_day"],
        "bit_xor(checksum) AS checksum",
        "sum(events_loaded) AS events_loaded",
        "count_if(first_seen_before IS NULL) AS issues_inserted",
        "count(first_seen_before) AS issues_updated",
        "count_if(first_loaded < first_seen_before) AS issues_backdated",
    )
    history = changes.withColumn("is_new", lit(True))
    if prior_ledger is not None:
        history = history.unionByName(
            prior_ledger.select(*changes.columns), allowMissingColumns=True
        )
    running_totals = history.selectExpr(
        "*",
        "sum(issues_inserted) OVER (PARTITION BY project_id ORDER BY load_day) AS issues_total",
        "sum(events_loaded) OVER (PARTITION BY project_id ORDER BY load_day) AS events_total",
    )
    return running_totals.where("is_new").drop("is_new")


def _stored(
    table: Table, template_df: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    return (
        table.read(keys).select(*template_df.columns)
        if table.exists()
        else template_df.limit(0)
    )


def _find_pending_days(arrivals: DataFrame, ledger: KeyedTable) -> list[int]:
    """Return the arrival days on which a project's capture checksum has no match in the ledger."""
    if ledger.exists():
        unique_captures = arrivals.select(
            *_LOAD_KEY, "capture_id", "received_at"
        ).distinct()
        input_checksums = aggregate(
            unique_captures,
            _LOAD_KEY,
            _CHECKSUM_EXPR,
            "min(received_at) AS received_at",
        )
        arrivals = input_checksums.join(
            ledger.read(), [*_LOAD_KEY, "checksum"], "left_anti"
        )
    return collect_arrival_days(arrivals)


def load_issues(
    captures: DataFrame,
    out_dir: str,
    days_per_commit: int = 7,
    through: date = date.max,
) -> DataFrame:
    """Merge new captures into the issue table in arrival order, and return the ledger.

    Days after `through` are deferred to a later run. New captures for an already loaded day are also
    merged, and the ledger is recomputed from that day onward. A backlog is processed in batches of
    `days_per_commit` days, which produces the same table and ledger as loading one day at a time.
    """
    spark = captures.sparkSession
    capture_journal = AppendTable(
        spark, f"{out_dir}/journals/issue_captures", split_by="load_day"
    )
    issue_days = KeyedTable(
        spark, f"{out_dir}/issue_days", ISSUE_KEY, split_by="load_day"
    )
    issues = KeyedTable(spark, f"{out_dir}/issue_totals", ISSUE_KEY)
    ledger = KeyedTable(spark, f"{out_dir}/issue_loads", _LOAD_KEY)
    arrivals = captures.withColumn("load_day", utc_day("received_at")).where(
        f"load_day <= DATE'{through}'"
    )
    pending_days = _find_pending_days(arrivals, ledger)
    for days in (
        split_into_commits(pending_days, days_per_commit)
        if pending_days or not ledger.exists()
        else ()
    ):
        is_in_batch = unix_date("load_day").isin(*days)
        is_before_batch = unix_date("load_day") < min(days, default=0)
        events = build_issue_events(
            arrivals.where(arrival_day_predicate(days)), "load_day"
        )
        existing_events = _stored(capture_journal, events).where(is_in_batch)
        new_events = materialize(
            events.join(existing_events, "capture_id", "left_anti")
        )
        time_range_exprs = (
            "min(occurred_at) AS first_seen",
            "max(occurred_at) AS last_seen",
        )
        daily_loads = aggregate(
            existing_events.union(new_events),
            [*ISSUE_KEY, "load_day"],
            _CHECKSUM_EXPR,
            "count(*) AS event_count",
            *time_range_exprs,
        )
        loads_to_merge = daily_loads.union(
            _stored(issue_days, daily_loads).where(~is_in_batch & ~is_before_batch)
        )
        prior_totals = aggregate(
            _stored(issue_days, daily_loads, loads_to_merge.select(*ISSUE_KEY)).where(
                is_before_batch
            ),
            ISSUE_KEY,
            "sum(event_count) AS event_count",
            "min(first_seen) AS first_seen",
            "max(last_seen) AS last_seen",
        )
        merged = materialize(_merge_daily_loads(loads_to_merge, prior_totals))
        latest_totals = first_per_group(merged, ISSUE_KEY, ["load_day DESC"]).select(
            *prior_totals.columns
        )
        ledger_rows = _build_ledger_rows(
            merged, ledger.read().where(is_before_batch) if ledger.exists() else None
        )
        # Commit the ledger last, because its checksums mark the days as complete.
        write_all(
            {
                capture_journal: new_events,
                issue_days: daily_loads,
                issues: latest_totals,
                ledger: ledger_rows,
            }
        )
    return ledger.read().drop("checksum")


def issue_table_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    through: date = date.max,
) -> DataFrame:
    """Upsert daily loads into the issue table, and report what each load changed."""
    captures = read_input(spark, data_dir, "error_captures", spread=True)
    return load_issues(captures, resolve_output_dir(spark, out_dir), through=through)
