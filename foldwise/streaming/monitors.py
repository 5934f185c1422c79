"""Stateful streaming jobs that maintain per-key aggregates using Spark's state store.

Each job processes the files that have arrived since its last run on the same output directory and returns its
table. Late rows are never dropped, and results do not depend on arrival order, micro-batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, expr, when
from pyspark.sql.types import StructType

from foldwise.functions import sql, to_label
from foldwise.models.factor import Factor
from foldwise.operators.columns import non_finite_to_null, to_long
from foldwise.operators.joins import align_predictions
from foldwise.plans.forecasts import SUBMISSION_TARGET_KEYS, SUBMISSION_KEY
from foldwise.plans.job import Job, Source
from foldwise.plans.patient_features import SUMMARY_FEATURES
from foldwise.plans.readings import PATIENT_KEYS, TIME_ORDER_COLUMNS, TREND_SIGNALS
from foldwise.plans.ridge import ALPHAS
from foldwise.runtime import create_local_df
from foldwise.sources.schemas import (
    BINARY_TARGETS,
    PATIENT_FORECASTS,
    PATIENT_HOURS,
    PATIENT_LABELS,
    RIDGE_FEATURES,
    RIDGE_SAMPLES,
    SIGNALS,
    VITAL_TARGETS,
)
from foldwise.streaming.series import SERIAL_SPAN, process_available_summaries
from foldwise.streaming.tables import BatchTable, arrivals, process_available_batches

WEIGHTS_SCHEMA = "alpha_no int, term_no int, alpha double, weight double, n_rows bigint"


def _upsert_changes(
    job: Job,
    changes_df: DataFrame,
    name: str,
    keys: Sequence[str],
    on_disk: bool = False,
) -> DataFrame:
    table = BatchTable(job.spark, job.path(name), changes_df.schema, keys)
    process_available_batches(job, changes_df, "update", table.write, on_disk)
    return table.read()


def stream_patient_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each patient's vital-sign means and gradients as readings arrive.

    Returns (split, pid, signal, n_rows, n_present, mean, earliest, latest, gradient).
    """
    agg_templates = (
        "count({0}) AS {0}_count",
        "avg({0}) AS {0}_mean",
        "min(IF({0} IS NULL, NULL, struct(hour_no, line_no, {0} AS value))) AS {0}_first",
        "max(IF({0} IS NULL, NULL, struct(hour_no, line_no, {0} AS value))) AS {0}_last",
    )
    with Job(spark, source, output) as job:
        readings_df = non_finite_to_null(
            arrivals(job, PATIENT_HOURS, files_per_batch), TREND_SIGNALS
        )
        patient_stats_df = readings_df.groupBy(*PATIENT_KEYS).agg(
            expr("count(*) AS n_rows"),
            *[
                expr(template.format(name))
                for name in TREND_SIGNALS
                for template in agg_templates
            ],
        )
        metric_templates = {
            "n_rows": "n_rows",
            "n_present": "{}_count",
            "mean": "{}_mean",
            "earliest": "{}_first.value",
            "latest": "{}_last.value",
            "gradient": "try_divide({}_last.value - {}_first.value, n_rows - 1)",
        }
        summary_df = to_long(
            patient_stats_df, PATIENT_KEYS, TREND_SIGNALS, "signal", **metric_templates
        )
        return _upsert_changes(job, summary_df, "summary", [*PATIENT_KEYS, "signal"])


def stream_patient_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
    line_span: int = SERIAL_SPAN,
) -> DataFrame:
    """Incrementally update each patient's raw summary features as readings arrive, for scoring by any saved model.

    Returns (split, pid, n_rows, *SUMMARY_FEATURES). Unlike in `stream_patient_summary`, missing vital signs are
    forward-filled, so a late reading also changes how subsequent rows are filled; see `streaming.series`.
    """
    with Job(spark, source, output) as job:
        readings_df = non_finite_to_null(
            arrivals(job, PATIENT_HOURS, files_per_batch), SIGNALS
        )
        schema = ", ".join(
            [
                "split string, pid bigint, n_rows bigint",
                *[f"{feature} double" for feature in SUMMARY_FEATURES],
            ]
        )
        table = BatchTable(
            spark, job.path("features"), StructType.fromDDL(schema), PATIENT_KEYS
        )
        process_available_summaries(
            job,
            readings_df,
            PATIENT_KEYS,
            TIME_ORDER_COLUMNS,
            SIGNALS,
            TREND_SIGNALS,
            table.write,
            line_span,
        )
        return table.read()


def stream_forecast_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update MSE and accuracy per submission and target, deduplicating redelivered rows.

    Returns (submission_id, target, n_pairs, mse, accuracy); `accuracy` is null for vital targets. Duplicates can
    arrive at any time, so the deduplication state retains every key and is stored on disk.
    """
    with Job(spark, source, output) as job:
        forecasts_df = arrivals(job, PATIENT_FORECASTS, files_per_batch).dropDuplicates(
            [SUBMISSION_KEY, "pid"]
        )
        pairs_df = align_predictions(
            forecasts_df,
            job.read(PATIENT_LABELS),
            "pid",
            BINARY_TARGETS,
            VITAL_TARGETS,
            [SUBMISSION_KEY],
        )
        is_correct = (to_label(col("score")) == col("label")).cast("int")
        metrics_df = pairs_df.groupBy(*SUBMISSION_TARGET_KEYS).agg(
            expr("count(*) AS n_pairs"),
            expr("avg((score - label) * (score - label)) AS mse"),
            when(col("target").isin(*BINARY_TARGETS), avg(is_correct)).alias(
                "accuracy"
            ),
        )
        return _upsert_changes(
            job, metrics_df, "figures", SUBMISSION_TARGET_KEYS, on_disk=True
        )


def stream_ridge_refit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    alphas: Sequence[float] = ALPHAS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refit ridge models as training rows arrive, matching a batch fit on all rows seen so far.

    Returns (alpha_no, term_no, alpha, weight, n_rows), where term 0 is the intercept. The streaming state holds
    the column means and covariances, so a refit never rereads historical rows.
    """
    columns = [*RIDGE_FEATURES, "y"]
    with Job(spark, source, output) as job:
        samples_df = arrivals(job, RIDGE_SAMPLES, files_per_batch).filter(
            sql.all_finite(columns)
        )
        column_pairs_df = (
            samples_df.selectExpr(f"array({sql.column_list(columns)}) AS point")
            .selectExpr("point", "posexplode(point) AS (i, x)")
            .selectExpr("i", "x", "posexplode(slice(point, 1, i + 1)) AS (j, other)")
        )
        moments_df = column_pairs_df.groupBy("i", "j").agg(
            F.count("*"), avg("x"), covar_pop("x", "other")
        )
        weights_table = BatchTable(
            spark,
            job.path("weights"),
            StructType.fromDDL(WEIGHTS_SCHEMA),
            ["alpha_no", "term_no"],
        )

        def refit(state_df: DataFrame, batch_id: int) -> None:
            n_rows, means, cov_matrix = (
                0,
                np.zeros(len(columns)),
                np.zeros((len(columns), len(columns))),
            )
            for i, j, count, mean, covariance in state_df.collect():
                n_rows, means[i], cov_matrix[i, j], cov_matrix[j, i] = (
                    count,
                    mean,
                    covariance,
                    covariance,
                )
            weights = (
                Factor.of_moments(n_rows, means, cov_matrix).ridge(
                    alphas, intercept=True
                )
                if n_rows
                else []
            )
            weight_rows = [
                (alpha_idx + 1, term_idx, alphas[alpha_idx], weight, n_rows)
                for (alpha_idx, term_idx), weight in np.ndenumerate(weights)
            ]
            weights_table.write(
                create_local_df(spark, WEIGHTS_SCHEMA, weight_rows), batch_id
            )

        process_available_batches(job, moments_df, "complete", refit)
        return weights_table.read()
