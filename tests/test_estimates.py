"""Tests that estimates stay within their error bounds and that models generalize to held-out data."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from telemill.operators.errors.templates import message_template_mining
from telemill.operators.latency.expectation import expected_latency_model
from telemill.operators.metrics.host_models import (
    host_anomaly_scores,
    score_hourly_anomalies,
)
from telemill.operators.trails.risk import error_risk_model
from telemill.sources.inputs import read_input
from telemill.sources.tables import read_table
from tests.plain.rules import by, distinct, groups, truncate_to_hour, route
from tests.support.compare import assert_same_rows, rows_of
from tests.support.data import InputDataset, at
from tests.support.outputs import read_output_rows

TIMING_GROUP_KEY = by("project_id environment release_version transaction_name")


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> InputDataset:
    """Build a dataset with groups large enough that the sketches are no longer exact."""
    rng = random.Random(5)
    return InputDataset.build(
        tmp_path_factory.mktemp("crowded"),
        timings=[
            {
                "install_id": n // 2,
                "transaction_name": f"/carts/{n}" if n % 2 else "load",
                "duration_ms": rng.expovariate(0.01),
            }
            for n in range(80_000)
        ],
        error_captures=[
            {
                "capture_id": n,
                "occurred_at": at(days=n % 9),
                "explicit_user": {"id": str(rng.randrange(30_000))},
            }
            for n in range(45_000)
        ],
    )


@pytest.fixture(params=["sample", "awkward", "crowded"])
def any_data(request) -> InputDataset:
    return request.getfixturevalue(request.param)


def approx_count(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=2 if true_count else 0)


def test_expected_latency_is_null_only_without_training_rows(spark, build):
    timings = [
        {"recorded_at": at(days=day), "duration_ms": 8.0, "transaction_name": str(day)}
        for day in range(4)
    ]
    assert_same_rows(
        expected_latency_model(spark, build(timings=timings[:3]).folder).select(
            "expected_ms"
        ),
        [(None,)] * 3,
    )
    assert_same_rows(
        expected_latency_model(spark, build(timings=timings).folder).select(
            "expected_ms"
        ),
        [(8.0,)] * 3,
    )


def area_under_curve(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, label in scores_and_labels if label == target]
        for target in (True, False)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_error_risk_holdout_auc_is_on_par_with_severity_count_baseline(
    spark, request, out, size
):
    dataset = request.getfixturevalue(size)
    crumbs_by_install_hour = groups(
        [c for c in dataset.crumbs if not c.is_clear],
        lambda crumb: (crumb.install_id, truncate_to_hour(crumb.recorded_at)),
    )
    error_hours = {
        (error.install_id, truncate_to_hour(error.occurred_at))
        for error in dataset.errors
    }
    holdout_days = sorted({hour.date() for _, hour in crumbs_by_install_hour})[-3:]
    rows = rows_of(error_risk_model(spark, dataset.folder, out))
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (*k, len(v), k in error_hours, k[1].date() in holdout_days)
            for k, v in crumbs_by_install_hour.items()
        ],
    )
    assert all(0 <= row[5] <= 1 for row in rows)

    holdout_rows = [row for row in rows if row[4]]
    model_auc = area_under_curve([(row[5], row[3]) for row in holdout_rows])
    baseline_auc = area_under_curve(
        [
            (
                sum(
                    c.severity in ("warning", "error")
                    for c in crumbs_by_install_hour[row[:2]]
                ),
                row[3],
            )
            for row in holdout_rows
        ]
    )
    assert model_auc >= baseline_auc - 0.02
    reported_aucs = {
        row["predictor"]: row["auc"]
        for row in read_output_rows(spark, out, "models/error_risk_quality")
    }
    assert reported_aucs == pytest.approx(
        {"model": model_auc, "baseline": baseline_auc}
    )


def test_error_risk_is_constant_if_training_has_no_errors(spark, build):
    breadcrumbs = [
        {
            "crumb_id": n,
            "recorded_at": at(days=n % 6),
            "severity": "error" if n % 4 else None,
        }
        for n in range(40)
    ]
    dataset = build(
        breadcrumbs=breadcrumbs,
        error_captures=[{"capture_id": 1, "occurred_at": at(days=5)}],
    )
    assert (
        error_risk_model(spark, dataset.folder).select("risk").distinct().count() == 1
    )


def test_persisted_baselines_score_new_readings(spark, build, out):
    host_anomaly_scores(
        spark,
        build(
            host_readings=[
                {"hostname": "web", "reading": r} for r in (0.25, 0.5, 0.75) * 10
            ]
        ).folder,
        out,
    )
    new_readings_df = read_input(
        spark,
        build(host_readings=[{"hostname": "web", "reading": 3.0}]).folder,
        "host_readings",
    )
    assert (
        score_hourly_anomalies(
            new_readings_df, read_table(spark, f"{out}/models/host_baselines")
        )
        .first()
        .score
        == 10
    )


def test_template_mining_recovers_original_format_strings(spark, build):
    rng = random.Random(8)
    format_strings = [
        "Cannot reach host {} from zone {}",
        "Cannot reach queue {} from zone {}",
        "User {} {} may not open this page",
        "Parcel lot{}7 is late",
        "Disk full",
        "Disk missing",
        "{} was not found",
        *("Timeout", "Cancelled", "Refused", "Aborted", "Closed"),
    ]

    def random_name():
        return "".join(rng.choices("bdfgklmnpr", k=7))

    captures = [
        {"capture_id": n, "message": fmt.format(random_name(), random_name())}
        for n, fmt in enumerate(format_strings * 20)
    ]
    templates_df = message_template_mining(
        spark, build(error_captures=captures).folder
    ).select("template", "template_events")
    expected = [
        fmt.replace("{} {}", "{}").replace("lot{}7", "{}").replace("{}", "<*>")
        for fmt in format_strings
    ]
    assert_same_rows(templates_df.distinct(), [(template, 20) for template in expected])
