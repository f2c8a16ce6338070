"""A model of expected call latency, used as the reference for recent latency.

Log duration is an overall mean plus one effect from each of `LEVELS`. Each level is fitted to the
residuals of the previous levels. Its effects are shrunk towards zero according to how much of the
between-group variance could be noise (empirical Bayes), so rare and unseen names fall back to their route.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.numbers import is_finite
from telemill.functions.routes import route_name
from telemill.functions.times import HOUR, period_number, period_start
from telemill.plans.columns import aggregate
from telemill.plans.evaluation import hold_out_last_days
from telemill.plans.joins import lookup_join
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import Table

LEVELS = {
    "route": ("project_id", "route"),
    "transaction": ("project_id", "transaction_name"),
    "release": ("project_id", "environment", "release_version"),
    "route_in_release": ("project_id", "release_version", "route"),
    "time_of_day": ("hour_of_day",),
}
_CELL_KEY = ["project_id", "environment", "release_version", "transaction_name", "hour"]


def aggregate_latency_cells(timings: DataFrame) -> DataFrame:
    """Compute `call_count` and log-duration `mean` and variance (`scatter`) per transaction, release and hour."""
    calls = timings.where(f"{is_finite.sql('duration_ms')} AND duration_ms > 0")
    return aggregate(
        calls.withColumn("hour", period_start("recorded_at", length=HOUR)),
        _CELL_KEY,
        "count(*) AS call_count",
        "avg(ln(duration_ms)) AS mean",
        "var_pop(ln(duration_ms)) AS scatter",
    ).selectExpr(
        "*",
        f"{route_name.sql('transaction_name')} AS route",
        f"pmod({period_number.sql('hour', length=HOUR)}, 24) AS hour_of_day",
    )


def _group_name_sql(level: str) -> str:
    return f"to_json(struct({', '.join(LEVELS[level])})) AS group_name"


def _with_effect(cells: DataFrame, effects: DataFrame, level: str) -> DataFrame:
    """Add the level's effect to each cell's `predicted` log duration."""
    joined = lookup_join(
        cells.selectExpr("*", _group_name_sql(level)),
        effects.select("group_name", "effect"),
        ["group_name"],
    )
    return joined.selectExpr(
        *cells.drop("predicted").columns, "predicted + coalesce(effect, 0) AS predicted"
    )


def _estimate_prior_weight(groups: DataFrame) -> float | None:
    """Estimate the prior's weight as a pseudo-count of calls; return None if groups differ only by noise.

    The weight is the ratio of within-group to between-group variance in a one-way random-effects ANOVA.
    """
    group_count, call_count, sum_squared_calls, ss_between, ss_total = (
        groups.selectExpr(
            "count(*)",
            "sum(calls)",
            "sum(pow(calls, 2))",
            "sum(pow(residual, 2) / calls)",
            "sum(squares)",
        ).first()
    )
    if group_count < 2 or call_count == group_count:
        return None
    within_variance = max(ss_total - ss_between, 0.0) / (call_count - group_count)
    between_variance = (ss_between - (group_count - 1) * within_variance) / (
        call_count - sum_squared_calls / call_count
    )
    return within_variance / between_variance if between_variance > 0 else None


def fit_latency_model(cells: DataFrame) -> DataFrame:
    """Fit the model to the output of `aggregate_latency_cells`; return rows of `level`, `group_name` and `effect`."""
    intercept = materialize(
        cells.selectExpr(
            "'overall' AS level",
            "'{}' AS group_name",
            "sum(call_count * mean) / sum(call_count) AS effect",
        )
    )
    model_terms = [intercept]
    cells = cells.withColumn("predicted", intercept.select("effect").scalar())
    for level in LEVELS:
        groups = materialize(
            aggregate(
                cells.selectExpr("*", _group_name_sql(level)),
                ["group_name"],
                "sum(call_count) AS calls",
                "sum(call_count * (mean - predicted)) AS residual",
                "sum(call_count * (scatter + pow(mean - predicted, 2))) AS squares",
            )
        )
        prior_weight = _estimate_prior_weight(groups)
        if prior_weight is not None:
            effects = groups.selectExpr(
                f"'{level}' AS level",
                "group_name",
                f"residual / (calls + {prior_weight!r}D) AS effect",
            )
            model_terms.append(effects)
            cells = _with_effect(cells, effects, level)
    return reduce(DataFrame.union, model_terms)


def predict_latency(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Add each cell's `predicted` log duration; null if the model had no training data."""
    cells = cells.withColumn(
        "predicted", model.where("level = 'overall'").select("effect").scalar()
    )
    for level in LEVELS:
        cells = _with_effect(cells, model.where(f"level = '{level}'"), level)
    return cells


def compute_holdout_rmse(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the RMSE of log duration for the model and for a per-transaction mean baseline."""
    transaction_key = ["project_id", "transaction_name"]
    weighted_mean = "sum(call_count * mean) / sum(call_count)"
    with_baseline = lookup_join(
        predictions,
        aggregate(training, transaction_key, f"{weighted_mean} AS usual"),
        transaction_key,
    )
    rmse_template = (
        "sqrt(sum(call_count * (scatter + pow(mean - {}, 2))) / sum(call_count))"
    )
    return with_baseline.withColumn(
        "overall", training.selectExpr(weighted_mean).scalar()
    ).selectExpr(
        "sum(call_count) AS held_out_calls",
        f"{rmse_template.format('predicted')} AS model_rmse",
        f"{rmse_template.format('coalesce(usual, overall)')} AS baseline_rmse",
    )


def expected_latency_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return observed and expected latency for the last three days, and store the model and its holdout error."""
    output_dir = resolve_output_dir(spark, out_dir)
    cells = hold_out_last_days(
        materialize(aggregate_latency_cells(read_input(spark, data_dir, "timings"))),
        "hour",
    )
    training = cells.where("NOT held_out")
    model = (
        Table(spark, f"{output_dir}/models/expected_latency")
        .write(fit_latency_model(training))
        .read()
    )
    predictions = materialize(predict_latency(cells.where("held_out"), model))
    Table(spark, f"{output_dir}/models/expected_latency_quality").write(
        compute_holdout_rmse(predictions, training)
    )
    return predictions.selectExpr(
        *_CELL_KEY,
        "call_count",
        "exp(mean) AS observed_ms",
        "exp(predicted) AS expected_ms",
    )
