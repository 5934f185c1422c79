import numpy as np
import pandas as pd
import pytest
from foldwise.models.linear_svm import fit_linear_svm, with_margin_scores
from tests import brute_force
from tests.helpers import to_pandas, to_spark

FEATURE_NAMES = ["u", "v", "noise", "flat"]


def make_ring_dataset(n_rows, seed):
    """Generate points with three targets: a minority-class inner disc, a sine wave and a noisy linear boundary."""
    rng = np.random.default_rng(seed)
    pdf = (
        pd.DataFrame(rng.normal(size=(n_rows, 3)), columns=FEATURE_NAMES[:3])
        .assign(flat=1.0)
        .reset_index()
    )
    return pdf.assign(
        label=(pdf.u**2 + pdf.v**2 < 0.5).astype(float),
        wave=3 * np.sin(2 * pdf.u) + 50,
        line=(pdf.u + pdf.v + rng.normal(size=n_rows) > 2).astype(float),
    )


@pytest.fixture(scope="module")
def train(spark):
    return to_spark(spark, make_ring_dataset(1500, seed=0))


@pytest.fixture(scope="module")
def unseen():
    return make_ring_dataset(1000, seed=1)


def test_linear_svm_objective_is_within_one_percent_of_optimum(spark, train):
    pdf = make_ring_dataset(300, seed=3).assign(label=lambda frame: frame.line)
    for labelled_pdf in (pdf, pdf.assign(label=(pdf.u > 1).astype(float))):
        model = fit_linear_svm(to_spark(spark, labelled_pdf), "index", FEATURE_NAMES)
        x = labelled_pdf[FEATURE_NAMES].to_numpy()
        sign = 2 * labelled_pdf.label.to_numpy() - 1
        costs = len(x) / 2 / np.where(sign > 0, (sign > 0).sum(), (sign < 0).sum())
        primal = model.weights @ model.weights / 2 + costs @ (
            1 - sign * (x @ model.weights + model.intercept)
        ).clip(0)
        centred = x - x.mean(axis=0)
        bounds = costs * sign.clip(max=0), costs * sign.clip(0)
        assert primal < 1.01 * brute_force.maximize_svm_dual(
            centred @ centred.T, sign, *bounds
        )


def test_linear_svm_fitted_on_single_class_returns_null_scores(train):
    model = fit_linear_svm(train.where("label = 0"), "index", FEATURE_NAMES)
    assert with_margin_scores(train, model).select(
        "margin", "distance", "score"
    ).distinct().collect() == [(None,) * 3]


def predict_forest_scores(model, df, feature_names=FEATURE_NAMES) -> np.ndarray:
    return to_pandas(
        model.score(df, "index", feature_names, "score"), "index"
    ).score.to_numpy()
