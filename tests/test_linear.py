import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.models import linear
from foldwise.models.factor import Factor, compute_group_factors
from tests import brute_force
from tests.helpers import to_spark

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) * [1, 1e3, 1e-3] + [5, 1e6, 0]
    return pd.DataFrame(x, columns=FEATURE_NAMES).assign(
        y=x @ [1, 2e-3, 300] + rng.normal(size=200)
    )


@pytest.mark.parametrize("intercept", [True, False])
def test_ridge_matches_dense_solver(spark, table, intercept):
    model = linear.fit_ridge(to_spark(spark, table), FEATURE_NAMES, "y", 0.5, intercept)
    weights, bias = brute_force.ridge(
        table[FEATURE_NAMES].to_numpy(), table.y.to_numpy(), 0.5, intercept
    )
    np.testing.assert_allclose(
        [*model.weights, model.intercept], [*weights, bias], rtol=1e-7
    )


def test_ols_returns_minimum_norm_solution_when_rank_deficient(spark, table):
    collinear_pdf = table.assign(b=10 * table.a, c=1e5)
    model = linear.fit_ols(to_spark(spark, collinear_pdf), FEATURE_NAMES, "y")
    slope = np.polyfit(table.a, table.y, 1)[0]
    np.testing.assert_allclose(
        model.weights, [slope / 101, 10 * slope / 101, 0], atol=1e-9
    )
    with pytest.raises(linear.FitError, match="not unique"):
        linear.fit_normal_equations(to_spark(spark, collinear_pdf), FEATURE_NAMES, "y")


def test_ols_is_numerically_stable_on_nearly_collinear_terms(spark):
    x = np.linspace(-0.1, 0.1, 300)
    terms = pd.DataFrame(
        {"x": x, "square": x**2, "exp": np.exp(x), "cos": np.cos(x), "one": 1.0}
    )
    assert np.linalg.cond(terms) > 1e6
    model = linear.fit_ols(
        to_spark(spark, terms.assign(y=terms @ [1, 2, 3, 4, 5])),
        list(terms),
        "y",
        intercept=False,
    )
    np.testing.assert_allclose(model.weights, [1, 2, 3, 4, 5], rtol=1e-6)


def test_lasso_zeroes_weak_feature(spark, table):
    model = linear.fit_lasso(to_spark(spark, table), FEATURE_NAMES, "y", alpha=0.1)
    x = table[FEATURE_NAMES].to_numpy()
    y = table.y.to_numpy()
    assert model.weights[2] == 0
    assert (
        brute_force.elastic_net_kkt_violation(
            x - x.mean(axis=0), y, model.weights, y.mean(), 0.1, 1.0
        )
        < 1e-8
    )


def test_ols_rejects_empty_input(spark, table):
    with pytest.raises(linear.FitError, match="too few"):
        linear.fit_ols(to_spark(spark, table).where("y IS NULL"), FEATURE_NAMES, "y")


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.integers(1, 40),
    st.sampled_from([0.01, 0.5, 1.0]),
    st.booleans(),
    st.booleans(),
)
def test_elastic_net_path_is_optimal_with_few_rows_and_duplicate_columns(
    seed, n_rows, l1_ratio, intercept, has_duplicate
):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 8)) @ rng.normal(size=(8, 8))
    x[:, 1] = x[:, 0] if has_duplicate else 1.0
    y = x[:, 2] + rng.normal(size=n_rows)
    factor = Factor(
        compute_group_factors(np.column_stack([x, y]), np.zeros(n_rows, int), 1)[0]
    )
    alphas = [0.001, 1.0, 0.03]
    for alpha, (bias, *weights) in zip(
        alphas,
        linear.elastic_net_path(factor, alphas, l1_ratio, intercept),
        strict=True,
    ):
        assert (
            brute_force.elastic_net_kkt_violation(
                x, y, np.array(weights), bias, alpha, l1_ratio
            )
            < 1e-8
        )
