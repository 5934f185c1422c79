"""Linear models on 21 basis terms: five features, their squares, exponentials and cosines, and a constant.

The constant is treated as a regular term, so the models have no intercept and penalise all 21 weights.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from foldwise.functions import expand_basis, sql
from foldwise.functions.scalars import basis_terms
from foldwise.models.cross_validation import (
    repeated_cv_rmse,
    tune_elastic_net,
    tune_lasso,
    tune_ridge,
)
from foldwise.models.factor import compute_table_factor
from foldwise.models.leave_one_out import (
    compute_loo_curve,
    nested_cv_rmse,
    tune_ridge_loo,
)
from foldwise.models.linear import LinearModel, elastic_net_path, fit_ols, require_rows
from foldwise.operators.columns import numbered_names, split_complete
from foldwise.operators.ordering import with_position
from foldwise.operators.splits import kfold
from foldwise.plans.job import Job, Source
from foldwise.runtime import materialize, create_local_df
from foldwise.sources.schemas import BASIS_FEATURES, BASIS_SAMPLES
from foldwise.sources.text import write_numbers

TERM_SQL = basis_terms(BASIS_FEATURES)
TERMS = numbered_names("term", len(TERM_SQL))

# Default penalty `grid` for each search, as (min, max, number of evenly spaced values).
RIDGE_GRID = (0.01, 100.0, 1000)
LEAVE_ONE_OUT_GRID = (0.01, 50.0, 1000)
NESTED_GRID = (0.001, 0.1, 10_000)
LASSO_GRID = (0.001, 0.01, 100)
# Candidate L1 ratios for the elastic net search.
L1_RATIOS = (0.001, 0.01, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 0.99, 0.999)


def _build_alpha_grid(grid: Sequence[float]) -> np.ndarray:
    if len(grid) != 3 or not 0 <= grid[0] <= grid[1] or grid[2] < 1:
        raise ValueError(
            f"a grid is (least penalty, greatest penalty, how many), not {grid}"
        )
    return np.linspace(grid[0], grid[1], int(grid[2]))


def _load_valid_rows(job: Job) -> DataFrame:
    """Load rows whose target and terms are all finite, leaving the features unexpanded to reduce shuffle size."""
    complete_df, incomplete_df = split_complete(
        job.read(BASIS_SAMPLES), ["y", *BASIS_FEATURES]
    )
    row_min, row_max = (
        f"{function}({sql.column_list(BASIS_FEATURES)})"
        for function in ("least", "greatest")
    )
    in_range = f"{sql.is_finite(f'{row_min} * {row_min}')} AND {sql.is_finite(f'exp({row_max})')}"
    overflow_df = complete_df.filter(f"NOT ({in_range})").withColumn(
        "reason", lit("a term overflows")
    )
    job.set_aside("samples", incomplete_df.unionByName(overflow_df))
    return complete_df.filter(in_range)


def _with_terms(valid_df: DataFrame) -> DataFrame:
    return valid_df.selectExpr(
        "*", *[f"{term} AS {name}" for term, name in zip(TERM_SQL, TERMS, strict=True)]
    )


def _export_weights(job: Job, model: LinearModel, **stats: float | None) -> DataFrame:
    """Write the weights to `weights.csv` and return one row per term, with `stats` as extra columns."""
    write_numbers(job.spark, model.weights, job.path("weights.csv"))
    schema = ", ".join(
        ["term_no int", *[f"{name} double" for name in ("weight", *stats)]]
    )
    stat_values = [
        None if value is None or np.isnan(value) else value for value in stats.values()
    ]
    return create_local_df(
        job.spark,
        schema,
        [(i, weight, *stat_values) for i, weight in enumerate(model.weights, 1)],
    )


def basis_expansion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Expand every row into its 21 terms. Returns (id, y, terms, complete); missing values and overflows are null."""
    with Job(spark, source, output) as job:
        expanded_df = job.read(BASIS_SAMPLES).select(
            "id",
            expr(sql.finite("y")).alias("y"),
            expand_basis(BASIS_FEATURES).alias("terms"),
        )
        return expanded_df.selectExpr(
            "*", "y IS NOT NULL AND forall(terms, term -> term IS NOT NULL) AS complete"
        )


def basis_ridge_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    grid: Sequence[float] = RIDGE_GRID,
    folds: int = 5,
) -> DataFrame:
    """Tune the ridge penalty by mean R-squared over contiguous folds, refit, and write the weights.

    Returns (term_no, weight, alpha, cv_r2).
    """
    with Job(spark, source, output) as job:
        folds_df = _with_terms(kfold(_load_valid_rows(job), ["id"], folds))
        tuned = tune_ridge(folds_df, TERMS, "y", _build_alpha_grid(grid), folds)
        return _export_weights(job, tuned.model, alpha=tuned.alpha, cv_r2=tuned.score)


def basis_ridge_loo_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    grid: Sequence[float] = LEAVE_ONE_OUT_GRID,
) -> DataFrame:
    """Tune the ridge penalty by leave-one-out error, refit, and write the weights and each row's error.

    Returns (term_no, weight, alpha, loo_mse).
    """
    with Job(spark, source, output) as job:
        expanded_df = _with_terms(_load_valid_rows(job))
        tuned, row_error = tune_ridge_loo(
            expanded_df, TERMS, "y", _build_alpha_grid(grid)
        )
        job.report(
            "left_out_errors",
            expanded_df.select("id", row_error.alias("squared_error")),
        )
        return _export_weights(job, tuned.model, alpha=tuned.alpha, loo_mse=tuned.score)


def basis_loo_penalty_curve(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    grid: Sequence[float] = LEAVE_ONE_OUT_GRID,
) -> DataFrame:
    """Compute the training error, weight norm and leave-one-out error for each ridge penalty.

    Returns (alpha_no, alpha, train_mse, weight_norm, loo_mse).
    """
    alphas = _build_alpha_grid(grid)
    with Job(spark, source, output) as job:
        expanded_df = _with_terms(_load_valid_rows(job))
        factor = compute_table_factor(expanded_df, TERMS, "y")
        loo_mse = compute_loo_curve(expanded_df, TERMS, "y", factor, alphas)
        fits = factor.ridge(alphas, intercept=False)
        curve = zip(
            alphas, factor.mse(fits), np.linalg.norm(fits, axis=1), loo_mse, strict=True
        )
        schema = "alpha_no int, alpha double, train_mse double, weight_norm double, loo_mse double"
        return create_local_df(
            spark,
            schema,
            [(alpha_no, *point) for alpha_no, point in enumerate(curve, 1)],
        )


def basis_nested_cv_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    grid: Sequence[float] = NESTED_GRID,
    folds: int = 10,
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Estimate the generalisation error of tuned ridge regression using nested cross-validation.

    Returns (scheme, repeat_no, fold, n_test, alpha, rmse, mean_rmse). The 'repeated' scheme covers all
    repeats, and 'single' covers only the first.
    """
    with Job(spark, source, output) as job:
        indexed_df = _with_terms(
            materialize(with_position(_load_valid_rows(job), ["id"]))
        )
        outer_results = nested_cv_rmse(
            indexed_df, TERMS, "y", _build_alpha_grid(grid), folds, repeats, seed
        )
        report = [
            (scheme, *fold, np.mean([rmse for *_, rmse in fold_results]))
            for scheme, fold_results in {
                "single": outer_results[:folds],
                "repeated": outer_results,
            }.items()
            for fold in fold_results
        ]
        schema = "scheme string, repeat_no int, fold int, n_test bigint, alpha double, rmse double, mean_rmse double"
        return create_local_df(spark, schema, report)


def basis_least_squares_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folds: int = 20,
    repeats: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Fit ordinary least squares, write the weights, and evaluate the model with repeated cross-validation.

    Returns (term_no, weight, cv_rmse).
    """
    with Job(spark, source, output) as job:
        valid_df = _load_valid_rows(job)
        model_future = job.meanwhile(
            lambda: fit_ols(_with_terms(valid_df), TERMS, "y", intercept=False)
        )
        indexed_df = _with_terms(with_position(valid_df, ["id"]))
        errors_df = repeated_cv_rmse(
            indexed_df, TERMS, "y", [0.0], folds, repeats, seed, intercept=False
        )
        ((cv_rmse,),) = errors_df.agg(avg("rmse")).collect()
        return _export_weights(job, model_future.result(), cv_rmse=cv_rmse)


def basis_lasso_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    grid: Sequence[float] = LASSO_GRID,
    folds: int = 2,
) -> DataFrame:
    """Tune the lasso penalty by cross-validation, and write the sparse weights and every candidate's error.

    Returns (term_no, weight, alpha, cv_mse).
    """
    with Job(spark, source, output) as job:
        folds_df = _with_terms(kfold(_load_valid_rows(job), ["id"], folds))
        tuned = tune_lasso(folds_df, TERMS, "y", _build_alpha_grid(grid), folds)
        candidates = zip(tuned.alphas, tuned.scores, strict=True)
        job.report(
            "candidates",
            create_local_df(spark, "alpha double, cv_mse double", candidates),
        )
        return _export_weights(job, tuned.model, alpha=tuned.alpha, cv_mse=tuned.score)


def basis_elastic_net_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    ratios: Sequence[float] = L1_RATIOS,
    n_alphas: int = 100,
    folds: int = 5,
) -> DataFrame:
    """Grid-search L1 ratios and penalties for the best elastic net, and write its weights.

    Returns (term_no, weight, ratio, alpha, cv_mse).
    """
    with Job(spark, source, output) as job:
        folds_df = _with_terms(kfold(_load_valid_rows(job), ["id"], folds))
        tuned = tune_elastic_net(folds_df, TERMS, "y", ratios, n_alphas, folds)
        return _export_weights(
            job, tuned.model, ratio=tuned.ratio, alpha=tuned.alpha, cv_mse=tuned.score
        )


def basis_weight_comparison(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    lasso_alpha: float = 0.001,
    ridge_alpha: float = 1e-10,
) -> DataFrame:
    """Compare least squares weights with weakly regularised lasso and ridge weights, using one pass over the data.

    Returns (model, term_no, weight, intercept, rmse). Only the lasso has an intercept.
    """
    with Job(spark, source, output) as job:
        factor = require_rows(
            compute_table_factor(_with_terms(_load_valid_rows(job)), TERMS, "y")
        )
        fits = {
            "least_squares": factor.ridge([0.0], intercept=False),
            "lasso": elastic_net_path(factor, [lasso_alpha], 1.0, intercept=True),
            "ridge": factor.ridge([ridge_alpha], intercept=False),
        }
        rows = []
        for name, fit in fits.items():
            intercept, *weights = fit[0]
            write_numbers(spark, weights, job.path(f"weights_{name}.csv"))
            rows += [
                (name, i, weight, intercept, factor.mse(fit)[0] ** 0.5)
                for i, weight in enumerate(weights, 1)
            ]
        return create_local_df(
            spark,
            "model string, term_no int, weight double, intercept double, rmse double",
            rows,
        )
