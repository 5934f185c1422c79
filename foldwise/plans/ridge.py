"""Jobs that compare ridge penalties under several cross-validation schemes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    posexplode,
    stddev_samp,
)

from foldwise.functions import constant
from foldwise.models.cross_validation import (
    fold_factors,
    repeated_cv_rmse,
    ridge_cv_rmse,
)
from foldwise.models.factor import (
    Factor,
    compute_gram_matrices,
    compute_grouped_factors,
)
from foldwise.operators.columns import non_finite_to_null, split_complete
from foldwise.operators.ordering import with_position
from foldwise.operators.power import power_transform
from foldwise.operators.splits import block_fold, kfold, shuffled_kfold, strided_fold
from foldwise.plans.job import Job, Source
from foldwise.runtime import create_local_df
from foldwise.sources.schemas import RIDGE_FEATURES, RIDGE_SAMPLES
from foldwise.sources.text import write_numbers

# Default regularisation strengths compared in the reports.
ALPHAS = (0.1, 1.0, 10.0, 100.0, 200.0)


def _load_valid_rows(job: Job) -> DataFrame:
    valid_df, invalid_df = split_complete(
        job.read(RIDGE_SAMPLES), ["y", *RIDGE_FEATURES]
    )
    job.set_aside("samples", invalid_df)
    return valid_df


def _build_mean_rmse_report(
    job: Job, folds_df: DataFrame, alphas: Sequence[float], folds: int
) -> DataFrame:
    train, test = fold_factors(folds_df, RIDGE_FEATURES, "y", folds)
    n_rows = int(test.count.sum())
    mean_rmse = (
        ridge_cv_rmse(train, test, alphas).mean(axis=0)
        if n_rows >= folds
        else [None] * len(alphas)
    )
    write_numbers(job.spark, mean_rmse, job.path("errors.csv"))
    rows = [
        (alpha_idx + 1, alpha, n_rows, mean_rmse[alpha_idx])
        for alpha_idx, alpha in enumerate(alphas)
    ]
    return create_local_df(
        job.spark, "alpha_no int, alpha double, n_rows bigint, rmse double", rows
    )


def ridge_cv_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 10,
) -> DataFrame:
    """Cross-validate ridge regression over consecutive folds in file order.

    Returns (alpha_no, alpha, n_rows, rmse) and writes the errors to `errors.csv`. `rmse` is the unweighted
    mean across folds, or null if there are fewer rows than folds.
    """
    with Job(spark, source, output) as job:
        return _build_mean_rmse_report(
            job, kfold(_load_valid_rows(job), ["line_no"], folds), alphas, folds
        )


def ridge_shuffled_cv_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 10,
    seed: int = 123,
) -> DataFrame:
    """Cross-validate like `ridge_cv_report`, using shuffled folds to avoid bias from drift in file order."""
    with Job(spark, source, output) as job:
        return _build_mean_rmse_report(
            job,
            shuffled_kfold(_load_valid_rows(job), "line_no", folds, seed),
            alphas,
            folds,
        )


def ridge_block_cv_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 10,
) -> DataFrame:
    """Cross-validate over equal-sized blocks (remainder rows are always used for training) and strided folds.

    Returns per-fold errors as (scheme, alpha_no, fold, alpha, n_train, n_test, rmse, mean_rmse). Both
    schemes are computed in a single pass by grouping rows by (block fold, strided fold).
    """
    with Job(spark, source, output) as job:
        indexed_df = with_position(_load_valid_rows(job), ["line_no"])
        fold_pair_id = coalesce(block_fold(folds), lit(folds)) * folds + strided_fold(
            folds
        )
        pair_factors = compute_grouped_factors(
            indexed_df, RIDGE_FEATURES, "y", fold_pair_id, (folds + 1) * folds
        ).r
        factors_by_block = pair_factors.reshape(
            folds + 1, folds, *pair_factors.shape[1:]
        )

        rows = []
        for scheme, factor_grid in {
            "block": factors_by_block,
            "strided": factors_by_block.swapaxes(0, 1),
        }.items():
            group_factors = Factor(factor_grid).total()
            train, test = group_factors.complements()[:folds], group_factors[:folds]
            fold_rmse = (
                ridge_cv_rmse(train, test, alphas)
                if test.count.all()
                else np.zeros((folds, 0))
            )
            mean_rmse = fold_rmse.mean(axis=0)
            write_numbers(spark, mean_rmse, job.path(f"errors_{scheme}.csv"))
            rows += [
                (
                    scheme,
                    alpha_idx + 1,
                    fold,
                    alphas[alpha_idx],
                    train.count[fold],
                    test.count[fold],
                    rmse,
                    mean_rmse[alpha_idx],
                )
                for (alpha_idx, fold), rmse in np.ndenumerate(fold_rmse.T)
            ]
        schema = """scheme string, alpha_no int, fold int, alpha double,
                    n_train bigint, n_test bigint, rmse double, mean_rmse double"""
        return create_local_df(spark, schema, rows)


def ridge_repeated_cv_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 10,
    repeats: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Average the RMSE over repeated shuffled cross-validation, so penalty selection does not depend on one split.

    Returns (alpha_no, alpha, n_rows, fits, rmse, spread); `spread` is the standard deviation of the per-repeat means.
    """
    with Job(spark, source, output) as job:
        indexed_df = with_position(_load_valid_rows(job), ["line_no"])
        rmse_df = repeated_cv_rmse(
            indexed_df, RIDGE_FEATURES, "y", alphas, folds, repeats, seed
        )
        summary_df = rmse_df.groupBy("alpha_no").agg(
            F.max("n_rows"), avg("rmse"), stddev_samp("rmse")
        )
        metrics_by_alpha = {
            alpha_no: metrics for alpha_no, *metrics in summary_df.collect()
        }
        rows = []
        for alpha_no, alpha in enumerate(alphas, 1):
            n_rows, rmse, rmse_stddev = metrics_by_alpha.get(alpha_no, (0, None, None))
            rows.append((alpha_no, alpha, n_rows, folds * repeats, rmse, rmse_stddev))
        write_numbers(spark, [rmse for *_, rmse, _ in rows], job.path("errors.csv"))
        schema = "alpha_no int, alpha double, n_rows bigint, fits int, rmse double, spread double"
        return create_local_df(spark, schema, rows)


def ridge_penalty_votes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    folds: int = 10,
    repeats: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Measure the stability of penalty selection across shuffled cross-validation repeats.

    Returns (alpha_no, alpha, wins, least_rmse, greatest_rmse): the number of repeats in which each penalty has
    the lowest RMSE, and its RMSE range. If wins are split between penalties, a single run is unreliable.
    """
    with Job(spark, source, output) as job:
        indexed_df = with_position(_load_valid_rows(job), ["line_no"])
        rmse_df = repeated_cv_rmse(
            indexed_df, RIDGE_FEATURES, "y", alphas, folds, repeats, seed
        )
        ranked_df = rmse_df.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY repeat_no ORDER BY rmse, alpha_no) AS rank",
        )
        alpha = element_at(
            constant(list(alphas), "array<double>"), col("alpha_no")
        ).alias("alpha")
        return ranked_df.groupBy("alpha_no", alpha).agg(
            expr("count_if(rank = 1 AND rmse IS NOT NULL) AS wins"),
            F.min("rmse").alias("least_rmse"),
            F.max("rmse").alias("greatest_rmse"),
        )


def fold_training_gram(
    spark: SparkSession, source: Source, output: str | None = None, *, folds: int = 10
) -> DataFrame:
    """Compute the Gram matrix of each fold's training set, so other tools can fit linear models from it.

    Returns (fold, i, j, product_sum) over the variables 1, x1 to x13 and y, indexed from 0. Each fold is
    aggregated once and the results are combined, which avoids replicating rows per fold.
    """
    with Job(spark, source, output) as job:
        fold_grams = compute_gram_matrices(
            kfold(_load_valid_rows(job), ["line_no"], folds),
            [*RIDGE_FEATURES, "y"],
            "fold",
            folds,
        )
        train_grams = np.stack(
            [np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(folds)]
        )
        rows = [
            (fold, i, j, product_sum)
            for (fold, i, j), product_sum in np.ndenumerate(train_grams)
            if i <= j
        ]
        return create_local_df(
            spark, "fold int, i int, j int, product_sum double", rows
        )


def power_transformed_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply a per-feature Yeo-Johnson transform to reduce skewness, then standardise the result.

    Returns (line_no, feature, raw, exponent, value) and saves the fitted transform.
    """
    with Job(spark, source, output) as job:
        samples_df = non_finite_to_null(
            job.read(RIDGE_SAMPLES), RIDGE_FEATURES
        ).withColumn("raws", array(*RIDGE_FEATURES))
        transformer = power_transform(samples_df, "raws", len(RIDGE_FEATURES))
        job.save_model("power_transform", transformer)

        exploded_df = samples_df.select(
            "line_no",
            "raws",
            posexplode(transformer.apply("raws")).alias("at", "value"),
        )
        feature_idx = col("at")
        return exploded_df.select(
            "line_no",
            constant(RIDGE_FEATURES, "array<string>")[feature_idx].alias("feature"),
            col("raws")[feature_idx].alias("raw"),
            constant(transformer.exponents.tolist(), "array<double>")[
                feature_idx
            ].alias("exponent"),
            expr("nanvl(value, NULL) AS value"),
        )
