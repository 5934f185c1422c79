"""Regression jobs for a target that approximates the mean of ten features, giving a known baseline for validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.functions import constant, row_mean, sql
from foldwise.models.linear import LinearModel, fit_normal_equations, fit_ols
from foldwise.operators.columns import split_complete
from foldwise.operators.metrics import regression_error
from foldwise.operators.scaling import fit_pipeline, impute_mean, fit_standardizer
from foldwise.plans.job import Job, Source
from foldwise.runtime import materialize
from foldwise.sources.delimited import write_csv
from foldwise.sources.model_store import load_model
from foldwise.sources.schemas import MEAN_FEATURES, MEAN_SAMPLES


def _load_train_and_test(job: Job) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated train and test splits."""
    samples_df = job.read(MEAN_SAMPLES).distinct()
    return samples_df.filter("split = 'train'"), samples_df.filter("split = 'test'")


def _load_valid_train_and_test(job: Job) -> tuple[DataFrame, DataFrame]:
    train_df, test_df = _load_train_and_test(job)
    valid_df, rejected_df = split_complete(train_df, ["y", *MEAN_FEATURES])
    job.set_aside(
        "samples", rejected_df.unionByName(split_complete(test_df, MEAN_FEATURES)[1])
    )
    return valid_df, test_df


def _write_submission(job: Job, model: LinearModel, test_df: DataFrame) -> DataFrame:
    """Write the predictions as CSV and return them with `row_mean` and their `mse` and `rmse` against it."""
    predictions_df = materialize(
        test_df.select(
            "id",
            model.prediction().alias("y"),
            row_mean(MEAN_FEATURES).alias("row_mean"),
        )
    )
    job.meanwhile(
        lambda: write_csv(
            predictions_df.orderBy("id").selectExpr("id AS Id", "y"),
            job.path("submission"),
        )
    )
    (metrics,) = regression_error(
        predictions_df.selectExpr("row_mean AS label", "y AS score").dropna()
    ).collect()
    return predictions_df.withColumns(
        {name: lit(metrics[name]).cast("double") for name in ("mse", "rmse")}
    )


def mean_regression_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit ordinary least squares on the training split and write a submission covering every test id.

    Returns (id, y, row_mean, rmse), where `rmse` is computed against the row means.
    Rows with missing values are quarantined, and incomplete test rows get no prediction.
    """
    with Job(spark, source, output) as job:
        train_df, test_df = _load_valid_train_and_test(job)
        return _write_submission(
            job, fit_ols(train_df, MEAN_FEATURES, "y"), test_df
        ).select("id", "y", "row_mean", "rmse")


def mean_origin_fit_submission(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit a linear model without an intercept and write a submission; fail if the weights are not unique.

    Returns (id, y, weights, mse), where `mse` is computed against the row means.
    """
    with Job(spark, source, output) as job:
        train_df, test_df = _load_valid_train_and_test(job)
        model = fit_normal_equations(train_df, MEAN_FEATURES, "y")
        weights = constant(model.weights.tolist(), "array<double>")
        return _write_submission(job, model, test_df).select(
            "id", "y", weights.alias("weights"), "mse"
        )


def score_with_saved_model(
    spark: SparkSession, model_folder: str, rows: DataFrame
) -> DataFrame:
    """Load a saved model and add a `prediction` column to `rows`. Fail if a fitted feature column is missing."""
    return load_model(spark, model_folder).transform(rows)


def saved_model_scoring(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit and save an imputer, scaler and regression pipeline, then reload it to score the test split.

    Returns (id, n_gaps, prediction). Missing values are imputed with training means, so every row gets a prediction.
    """

    def get_remaining_features(df: DataFrame) -> list[str]:
        return [name for name in MEAN_FEATURES if name in df.columns]

    with Job(spark, source, output) as job:
        train_df, test_df = _load_train_and_test(job)
        model = fit_pipeline(
            materialize(train_df.filter(sql.is_finite("y"))),
            lambda df: impute_mean(df, MEAN_FEATURES),
            lambda df: fit_standardizer(df, get_remaining_features(df)),
            lambda df: fit_ols(df, get_remaining_features(df), "y"),
        )
        with_missing_count_df = test_df.selectExpr(
            "*", f"{sql.non_finite_count(MEAN_FEATURES)} AS n_gaps"
        )
        scored_df = score_with_saved_model(
            spark, job.save_model("regression", model), with_missing_count_df
        )
        return scored_df.select("id", "n_gaps", "prediction")
