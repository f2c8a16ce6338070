"""Logistic regression model that scores each install's hourly error risk from its breadcrumb activity."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, from_json, inline, lit

from telemill.functions.times import HOUR, period_start
from telemill.operators.trails.attach import PROBLEM_SEVERITIES
from telemill.plans.columns import aggregate
from telemill.plans.evaluation import area_under_roc, hold_out_last_days
from telemill.session import materialize, resolve_output_dir
from telemill.sources.inputs import read_input
from telemill.sources.tables import Table, write_all

# To avoid leakage, features use only the hour's own breadcrumbs, never its errors or install identity.
FEATURES = {
    "activity": "log1p(crumb_count)",
    "any_problem": "double(problem_count > 0)",
    "problems": "log1p(problem_count)",
    "failures": "log1p(failure_count)",
}
_MODEL_SCHEMA = "intercept DOUBLE, weights MAP<STRING, DOUBLE>"


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression coefficients for `FEATURES`. Scoring uses a native SQL expression."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        terms = [
            f"{self.intercept!r}D",
            *(
                f"{weight!r}D * {FEATURES[name]}"
                for name, weight in self.weights.items()
            ),
        ]
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def as_table(self, spark: SparkSession) -> DataFrame:
        return spark.range(0, 1, 1, 1).select(
            inline(array(from_json(lit(json.dumps(asdict(self))), _MODEL_SCHEMA)))
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> RiskModel:
        return cls(**model_df.first().asDict())


def build_hourly_features(breadcrumbs: DataFrame, captures: DataFrame) -> DataFrame:
    """Return breadcrumb counts and the `had_error` label for each install and hour that has breadcrumbs."""
    hour = period_start("recorded_at", length=HOUR).alias("hour")
    hourly_counts = aggregate(
        breadcrumbs.where("NOT is_clear")
        .select("crumb_id", "install_id", hour, "severity")
        .distinct(),
        ["install_id", "hour"],
        "count(*) AS crumb_count",
        f"count_if(severity IN {PROBLEM_SEVERITIES}) AS problem_count",
        "count_if(severity = 'error') AS failure_count",
    )
    error_hours = captures.select(
        "install_id", period_start("occurred_at", length=HOUR).alias("hour")
    ).distinct()
    labelled = hourly_counts.join(
        error_hours.withColumn("had_error", lit(True)), ["install_id", "hour"], "left"
    )
    return labelled.fillna({"had_error": False})


def fit_risk_model(hourly_features: DataFrame) -> RiskModel:
    """Fit the model to `build_hourly_features` output. Return a constant model if either class is missing."""
    # Collapse hours with the same counts and label into one weighted example, so the solver iterates over few rows.
    examples = materialize(
        hourly_features.groupBy(
            "crumb_count", "problem_count", "failure_count", "had_error"
        ).count()
    )
    if examples.select("had_error").distinct().count() < 2:
        return RiskModel(0.0, {})
    feature_vector = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
    training_df = examples.select(
        feature_vector.alias("features"), expr("double(had_error) AS label"), "count"
    )
    lr_model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5).fit(
        training_df
    )
    return RiskModel(
        lr_model.intercept,
        dict(zip(FEATURES, lr_model.coefficients.toArray().tolist())),
    )


def evaluate_on_holdout(predictions: DataFrame) -> DataFrame:
    """Compute the holdout ROC AUC of the model and of a baseline that ranks by `problem_count`."""
    scores = predictions.where("held_out").selectExpr(
        "had_error",
        "stack(2, 'model', risk, 'baseline', double(problem_count)) AS (predictor, score)",
    )
    return area_under_roc(scores, ["predictor"], "score", "had_error")


def error_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each install's hourly error risk, and store the model and its holdout metrics."""
    output_dir = resolve_output_dir(spark, out_dir)
    breadcrumbs = read_input(spark, data_dir, "breadcrumbs")
    captures = read_input(spark, data_dir, "error_captures")
    hourly_features = hold_out_last_days(
        materialize(build_hourly_features(breadcrumbs, captures)), "hour"
    )
    model = fit_risk_model(hourly_features.where("NOT held_out"))
    predictions = hourly_features.withColumn("risk", model.risk())
    write_all(
        {
            Table(spark, f"{output_dir}/models/error_risk"): model.as_table(spark),
            Table(
                spark, f"{output_dir}/models/error_risk_quality"
            ): evaluate_on_holdout(predictions),
        }
    )
    return predictions.select(
        "install_id", "hour", "crumb_count", "had_error", "held_out", "risk"
    )
