"""Attribution, counting and clustering of the users affected by errors."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from telemill.functions.events import user_or_null
from telemill.functions.rule import rule
from telemill.functions.sketches import distinct_sketch
from telemill.functions.text import is_blank
from telemill.functions.times import utc_day
from telemill.plans.columns import aggregate
from telemill.plans.components import connected_components
from telemill.plans.joins import lookup_join
from telemill.plans.ordered import as_of_join, running
from telemill.session import materialize_as_table, resolve_output_dir
from telemill.sources.days import collect_distinct_days, filter_by_days
from telemill.sources.inputs import read_input
from telemill.sources.loads import LoadOptions, unseen_input
from telemill.sources.tables import DailyTable, KeyedTable, write_all

# The maximum of this struct up to a given time is the user switch in effect at that time.
SWITCH_STRUCT = "struct(switched_at, switch_id, new_user)"


def with_signed_in_user(
    df: DataFrame, switches: DataFrame, time_column: str, id_column: str
) -> DataFrame:
    """Add the `signed_in_user` of each row's install as of `time_column`; null after a sign-out."""
    joined = as_of_join(
        df,
        switches,
        ["install_id"],
        time_column,
        "switched_at",
        id_column,
        latest=running("max", SWITCH_STRUCT),
    )
    return joined.select(
        *df.columns, user_or_null("latest.new_user").alias("signed_in_user")
    )


def with_affected_user(
    captures: DataFrame, switches: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per capture with `columns` and its `user`: the explicit user, or else the signed-in one.

    An explicit user with no fields set means that the error has no affected user.
    """
    deduplicated = captures.select(
        "capture_id", "install_id", "occurred_at", "explicit_user", *columns
    ).distinct()
    user = user_or_null("coalesce(explicit_user, signed_in_user)")
    enriched = with_signed_in_user(deduplicated, switches, "occurred_at", "capture_id")
    return enriched.withColumn("user", user).drop("signed_in_user")


@rule
def _user_hash(user: str) -> str:
    return f"IF({user}.id IS NULL, NULL, xxhash64({user}.id))"


def _find_days_to_recompute(errors: DataFrame, new_sign_ins: DataFrame) -> set[str]:
    """Return the days with stored `errors` whose user may change because of the new sign-ins."""
    earliest_sign_ins = materialize_as_table(
        aggregate(new_sign_ins, ["install_id"], "min(switched_at) AS since")
    )
    first_day = earliest_sign_ins.select(F.min(unix_date(utc_day("since")))).first()[0]
    if first_day is None:
        return set()
    candidates = errors.where(f"NOT has_own_user AND unix_date(day) >= {first_day}")
    return collect_distinct_days(
        lookup_join(candidates, earliest_sign_ins, ["install_id"], "inner").where(
            "occurred_at >= since"
        )
    )


def _build_daily_sketches(errors: DataFrame, sign_ins: DataFrame) -> DataFrame:
    latest_sign_in = running("max", "struct(switched_at, switch_id, user_hash)")
    joined = as_of_join(
        errors,
        sign_ins,
        ["install_id"],
        "occurred_at",
        "switched_at",
        "capture_id",
        latest=latest_sign_in,
    )
    user_sketch = distinct_sketch.sql("IF(has_own_user, own_hash, latest.user_hash)")
    return aggregate(
        joined,
        ["project_id", "exception_class", "day"],
        "count(*) AS event_count",
        f"{user_sketch} AS users",
    )


def store_user_summaries(
    captures: DataFrame,
    switches: DataFrame,
    out_dir: str,
    load: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Store the event count and a mergeable user sketch per project, class and day, and return all days.

    Processed captures and switches are journaled with hashed user ids. As a result, no capture is counted
    twice, sign-ins carry over to later loads, and a late-arriving sign-in recomputes the days it affects.
    """
    spark = captures.sparkSession
    fact_columns = [
        "capture_id",
        "project_id",
        "exception_class",
        "install_id",
        "occurred_at",
    ]
    explicit_user_exprs = [
        "explicit_user IS NOT NULL AS has_own_user",
        f"{_user_hash.sql('explicit_user')} AS own_hash",
    ]
    errors = captures.selectExpr(*fact_columns, *explicit_user_exprs).withColumn(
        "day", utc_day("occurred_at")
    )
    new_errors = errors_to_summarize = materialize_as_table(errors.distinct())
    days = collect_distinct_days(new_errors) | load.replaced_days

    sign_in_journal = KeyedTable(
        spark, f"{out_dir}/journals/affected_sign_ins", ["switch_id"]
    )
    sign_ins = switches.select(
        "switch_id",
        "install_id",
        "switched_at",
        _user_hash("new_user").alias("user_hash"),
    )
    new_sign_ins = (
        lookup_join(sign_ins, sign_in_journal.read(), sign_ins.columns, "left_anti")
        if sign_in_journal.exists()
        else sign_ins
    )
    error_journal = DailyTable(
        spark, f"{out_dir}/journals/affected_users", load.replaced_days
    )
    if error_journal.exists():
        days |= _find_days_to_recompute(error_journal.read(), new_sign_ins)
        stored_errors = filter_by_days(error_journal.read(), days - load.replaced_days)
        new_errors = new_errors.join(stored_errors, "capture_id", "left_anti")
        errors_to_summarize = stored_errors.unionByName(new_errors)
    if sign_in_journal.exists():
        prior_sign_ins = sign_in_journal.read(
            errors_to_summarize.select("install_id")
        ).join(sign_ins, "switch_id", "left_anti")
        sign_ins = sign_ins.unionByName(prior_sign_ins)

    summaries = DailyTable(spark, f"{out_dir}/affected_user_summaries", days)
    if days or not sign_in_journal.exists() or not new_sign_ins.isEmpty():
        # Write the journals last, so that retrying an interrupted run detects the same new rows.
        write_all(
            {
                summaries: _build_daily_sketches(errors_to_summarize, sign_ins),
                error_journal: new_errors,
                sign_in_journal: new_sign_ins,
            }
        )
    return summaries.read()


def estimate_trailing_week_users(summaries: DataFrame) -> DataFrame:
    """Estimate distinct users per day and per trailing 7-day window from the daily summaries."""
    exploded = summaries.selectExpr("*", "explode(sequence(0, 6)) AS days_later")
    return aggregate(
        exploded,
        ["project_id", "exception_class", expr("date_add(day, days_later) AS day")],
        "sum(event_count) FILTER (WHERE days_later = 0) AS event_count",
        "hll_sketch_estimate(hll_union_agg(users) FILTER (WHERE days_later = 0)) AS users_day",
        "hll_sketch_estimate(hll_union_agg(users)) AS users_7d",
    ).where("event_count IS NOT NULL")


def cluster_installs_by_user(switches: DataFrame, captures: DataFrame) -> DataFrame:
    """Cluster installs into connected components, linking those that share a signed-in user."""
    user_key = ["project_id", "user_id"]
    sign_ins = switches.selectExpr(
        "project_id", "new_user.id AS user_id", "install_id"
    ).where(~is_blank("user_id"))
    # Linking each install to its user's lowest install id connects them all without generating every pair.
    hubs = aggregate(
        sign_ins, user_key, "min(install_id) AS hub", "max(install_id) AS last"
    ).where("hub < last")
    components = connected_components(
        lookup_join(sign_ins.distinct(), hubs, user_key, "inner").select(
            "install_id", "hub"
        )
    )
    install_records = captures.select("install_id", "capture_id").unionByName(
        switches.select("install_id"), allowMissingColumns=True
    )
    installs = (
        aggregate(
            install_records, ["install_id"], "count(DISTINCT capture_id) AS errors"
        )
        .join(components.toDF("install_id", "component"), "install_id", "left")
        .selectExpr(
            "install_id", "coalesce(component, install_id) AS cluster_id", "errors"
        )
    )
    totals = aggregate(
        installs,
        ["cluster_id"],
        "count(*) AS cluster_installs",
        "sum(errors) AS cluster_errors",
    )
    return lookup_join(installs, totals, ["cluster_id"]).drop("errors")


def error_current_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error's affected user, and whether that user was passed explicitly or signed in."""
    users = with_affected_user(
        read_input(spark, data_dir, "error_captures"),
        read_input(spark, data_dir, "user_switches"),
    )
    return users.selectExpr(
        "capture_id",
        "user.id AS user_id",
        "user.email AS user_email",
        "user.username",
        "CASE WHEN user IS NULL THEN 'none' WHEN explicit_user IS NULL THEN 'current' ELSE 'explicit' END AS origin",
    )


def approx_affected_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Collection[date] = (),
) -> DataFrame:
    """Estimate affected users per exception class, by day and trailing week, from stored mergeable sketches."""
    output_dir = resolve_output_dir(spark, out_dir)
    load = LoadOptions(days=days)
    switches = read_input(spark, data_dir, "user_switches")
    seen_files_path = f"{output_dir}/seen_files/affected_user_summaries"
    with unseen_input(
        spark, data_dir, "error_captures", seen_files_path, load
    ) as captures:
        return estimate_trailing_week_users(
            store_user_summaries(captures, switches, output_dir, load)
        )


def affected_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installs by shared users, so that a customer with several devices counts once."""
    switches = read_input(spark, data_dir, "user_switches")
    captures = read_input(spark, data_dir, "error_captures")
    return cluster_installs_by_user(switches, captures)
