"""Compare jobs end to end against pandas reference implementations that share no code with the jobs' SQL."""

import numpy as np
import pandas as pd
import pytest
from foldwise.plans.forecasts import forecast_log_loss, forecast_roc_curves
from foldwise.plans.patient_features import patient_knn_features
from foldwise.sources.schemas import BINARY_TARGETS, SIGNALS
from tests import brute_force
from tests.helpers import load, to_pandas

CURVE_KEYS = ["submission_id", "target"]


@pytest.fixture(scope="module")
def pairs(rough) -> pd.DataFrame:
    scores = (
        load(rough, "patient_forecasts")
        .drop_duplicates()
        .melt(["submission_id", "pid"], BINARY_TARGETS, "target", "score")
    )
    labels = load(rough, "patient_labels").melt(
        "pid", BINARY_TARGETS, "target", "label"
    )
    return scores.merge(labels[labels.label.isin([0, 1])]).dropna()


def test_roc_curves(spark, rough, pairs):
    actual = dict(
        list(
            to_pandas(forecast_roc_curves(spark, rough), "point_no").groupby(CURVE_KEYS)
        )
    )
    expected = {
        key: group
        for key, group in pairs.groupby(CURVE_KEYS)
        if group.label.nunique() == 2
    }
    assert actual.keys() == expected.keys()
    for key, group in expected.items():
        thresholds = np.array([np.inf, *sorted(set(group.score), reverse=True)])
        fpr, tpr = (
            (group.score[group.label == label].to_numpy() >= thresholds[:, None]).mean(
                axis=1
            )
            for label in (0, 1)
        )
        areas = [
            np.trapezoid(tpr[: stop + 1], fpr[: stop + 1])
            for stop in range(len(thresholds))
        ]
        curve = actual[key][["threshold", "fpr", "tpr", "area"]].fillna(np.inf)
        np.testing.assert_allclose(
            curve, np.column_stack([thresholds, fpr, tpr, areas]), atol=1e-12
        )


def test_log_loss(spark, rough, pairs):
    actual = to_pandas(forecast_log_loss(spark, rough), *CURVE_KEYS)
    valid_pairs = pairs[pairs.score.between(0, 1)]
    for row, (key, group) in zip(
        actual.itertuples(index=False), valid_pairs.groupby(CURVE_KEYS), strict=True
    ):
        losses = -np.log(
            np.where(group.label, group.score, 1 - group.score).clip(np.exp(-100))
        )
        pos_weight = (1 - group.label).sum() / (group.label.sum() or np.nan)
        weighted_loss = (
            losses * (1 + (pos_weight - 1) * group.label.to_numpy())
        ).mean()
        assert row == pytest.approx(
            (*key, len(group), losses.mean(), pos_weight, weighted_loss), nan_ok=True
        )


def test_knn_features(spark, rough):
    means = load(rough, "patient_hours").groupby(["split", "pid"])[list(SIGNALS)].mean()
    features = means.loc[:, means.loc["train"].notna().mean() > 0.3]
    scaled = (features - features.loc["train"].mean()) / features.loc["train"].std(
        ddof=0
    )
    expected = scaled.fillna(0)
    imputed = (
        pd.DataFrame(brute_force.find_nearest_donors(scaled, scaled.loc["train"], 3))
        .groupby([0, 1])[5]
        .mean()
    )
    for (patient, signal), value in imputed.items():
        expected.loc[patient, signal] = value
    actual = (
        patient_knn_features(spark, rough)
        .toPandas()
        .pivot(index=["split", "pid"], columns="signal")
    )
    np.testing.assert_allclose(actual.value[scaled.columns], expected, atol=1e-9)
    np.testing.assert_array_equal(actual.imputed[scaled.columns], scaled.isna())
