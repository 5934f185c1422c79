"""End-to-end job tests on small synthetic datasets with hand-calculated expected results."""

import math

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import forecasts
from foldwise.plans.basis import basis_loo_penalty_curve
from foldwise.plans.readings import feature_screening
from foldwise.sources.schemas import (
    BINARY_TARGETS,
    SEPSIS_TARGET,
    SIGNALS,
    TARGETS,
    VITAL_TARGETS,
)


def make_wide_targets(pids, binary_values, vital_values) -> pd.DataFrame:
    columns = dict.fromkeys(BINARY_TARGETS, binary_values) | dict.fromkeys(
        VITAL_TARGETS, vital_values
    )
    return pd.DataFrame(
        columns, index=pd.Index(pids, name="pid"), dtype=float
    ).reset_index()


@pytest.fixture(scope="module")
def contest(tmp_path_factory):
    """Write labels and two submissions to a temporary directory.

    Submission 1 is complete and misclassifies one patient. Submission 2 omits pid 4, adds pid 9 and duplicates pid 1.
    """
    data_dir = tmp_path_factory.mktemp("contest")
    make_wide_targets([1, 2, 3, 4], [1, 1, 0, 0], [10, 20, 30, 40]).to_parquet(
        data_dir / "patient_labels.parquet"
    )
    valid = make_wide_targets(
        [1, 2, 3, 4], [0.9, 0.3, 0.4, 0.1], [10, 20, 30, 40]
    ).assign(submission_id=1)
    invalid = make_wide_targets(
        [1, 1, 2, 3, 9], [0.9, 0.9, 0.8, 0.7, 1.5], [5, 5, 5, 5, None]
    ).assign(submission_id=2)
    pd.concat([valid, invalid.assign(**{SEPSIS_TARGET: math.nan})]).to_parquet(
        data_dir / "patient_forecasts.parquet"
    )
    return data_dir


def test_validation_counts_errors_and_reports_unmatched_pids(spark, contest, tmp_path):
    actual = sorted(forecasts.submission_validation(spark, contest, tmp_path).collect())
    assert actual == [(1, 4, 0, 4, 0, 0, 0, 0, True), (2, 5, 1, 3, 1, 1, 8, 10, False)]
    unmatched = pd.read_parquet(tmp_path / "reports" / "unmatched_pids")
    assert sorted(unmatched.itertuples(index=False)) == [
        (2, 4, "missing"),
        (2, 9, "unknown"),
    ]


def test_score_is_mean_of_three_subscores(spark, contest):
    first, second = sorted(forecasts.submission_score(spark, contest).collect())
    assert tuple(first) == pytest.approx((1, 4, 0.75, 0.75, 1, 2.5 / 3)) and second == (
        2,
        3,
        1,
        None,
        0.5,
        None,
    )


def test_self_check_reports_each_invalid_column(spark, contest):
    actual = {
        row[:2]: row[2:]
        for row in forecasts.submission_self_check(spark, contest).collect()
    }
    assert {actual[1, target][-1] for target in TARGETS} == {"ok"}
    assert actual[2, BINARY_TARGETS[0]] == (4, 0, 1, 0, 4, "one_sided")
    assert actual[2, SEPSIS_TARGET] == (4, 4, 0, 0, 0, "empty")
    assert actual[2, VITAL_TARGETS[0]] == (4, 1, None, None, None, "constant")


def test_selects_best_submission_per_target(spark, contest):
    rows = sorted(forecasts.best_forecast_assembly(spark, contest).collect())
    assert rows[0].winners == [2] * 10 + [1] * 5
    predictions = [
        (row.pid, row[BINARY_TARGETS[0]], row[SEPSIS_TARGET]) for row in rows
    ]
    assert predictions == [
        (1, 0.9, 0.9),
        (2, 0.8, 0.3),
        (3, 0.7, 0.4),
        (4, None, 0.1),
        (9, 1.5, None),
    ]


def test_mean_batch_f1_differs_from_overall_f1(spark, contest):
    summary_df = forecasts.forecast_batch_summary(spark, contest, batch_size=2).where(
        f"target = '{SEPSIS_TARGET}'"
    )
    assert summary_df.first()[2:] == pytest.approx(
        (4, 2, 1 / 3, 1 / 3, 2 / 3), abs=1e-6
    )


def test_classification_report_metrics(spark, contest):
    report_df = forecasts.forecast_class_report(spark, contest).where(
        f"target = '{SEPSIS_TARGET}'"
    )
    metrics = sorted(
        map(tuple, report_df.select("precision", "recall", "f1", "support").collect())
    )
    averages = (5 / 6, 0.75, 11 / 15, 4)
    assert metrics == list(
        map(pytest.approx, [(2 / 3, 1, 0.8, 2), averages, averages, (1, 0.5, 2 / 3, 2)])
    )


def test_feature_screening_applies_first_matching_rule(spark, tmp_path):
    measurements = {
        "age": [20, 40, 60],
        "rrate": [1, 3, 5],
        "heartrate": [9, 5, 1],
        "abpm": [1, 2, 1],
    }
    readings = pd.DataFrame(measurements, columns=SIGNALS, dtype=float).assign(
        line_no=range(3), pid=range(3), hour_no=1
    )
    readings.assign(split="train").to_parquet(tmp_path / "patient_hours.parquet")
    actual = {
        row.signal: row[3:] for row in feature_screening(spark, tmp_path).collect()
    }
    expected = [
        ("kept", None),
        ("correlated", "age"),
        ("kept", None),
        ("flat", None),
        ("rare", None),
    ]
    assert [actual[name] for name in SIGNALS[:5]] == expected


def test_penalty_curve_uses_custom_grid(spark, tiny):
    assert [
        row.alpha
        for row in basis_loo_penalty_curve(spark, tiny, grid=(1, 3, 3)).collect()
    ] == [1, 2, 3]
