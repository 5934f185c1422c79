"""Gaussian kernel jobs for patient data: low-rank feature maps and leakage-free pipeline cross-validation."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit

from foldwise.functions import constant, sql
from foldwise.models.chains import score_by_chain
from foldwise.models.estimators import KernelChain
from foldwise.models.landmarks import Accuracy, KernelMap, View, choose_landmarks
from foldwise.models.linear import FitError
from foldwise.models.shards import sharded
from foldwise.operators.columns import replace_columns, to_long
from foldwise.operators.roc import roc_auc
from foldwise.operators.splits import stratified_kfold
from foldwise.plans.cohort import labelled_patients
from foldwise.plans.job import Job, Source
from foldwise.plans.patient_features import (
    SUMMARY_FEATURES,
    summarize_patients,
    summary_features,
)
from foldwise.plans.readings import PATIENT_KEYS, readings
from foldwise.runtime import materialize, create_local_df, ensure_min_partitions
from foldwise.sources.schemas import LAB_TARGETS

# Approximate number of patients (or all, if fewer) paired with each patient to estimate the kernel approximation error.
PARTNERS = 2048
MIN_FEATURES = 16


def approx_kernel_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    gamma: float | None = None,
    error: float = 0.01,
    seed: int = 42,
) -> DataFrame:
    """Compute per-patient vectors whose dot products approximate the Gaussian kernel of the summary features.

    Returns (split, pid, features, rms_error). The kernel is exp(-gamma * squared distance), where gamma defaults to
    1 / n_features. The dimension is increased until the RMSE over pairs of training patients is within `error`.
    Reports the error for each dimension tried and saves the feature map.
    """
    with Job(spark, source, output) as job:
        features = summary_features(job)
        if not features.names:
            return create_local_df(
                spark,
                "split string, pid bigint, features array<float>, rms_error double",
                [],
            )
        train_df = features.table.filter("split = 'train'")
        n_features = len(features.names)
        gamma, vector_col = gamma or 1 / n_features, expr(
            f"array({sql.column_list(features.names)})"
        )
        accuracy = Accuracy(error, MIN_FEATURES, partners=PARTNERS)
        with sharded(
            train_df, ["pid"], vector_col, n_features, train_df.count() // PARTNERS + 1
        ) as shards:
            (landmarks,) = choose_landmarks(
                shards, [View.plain([gamma], n_features)], accuracy, seed
            )
        if (landmarks.error or 0) > error:
            raise FitError(
                f"{len(landmarks.points)} features leave an error of {landmarks.error:.2g}; allow a larger one"
            )

        kernel_map = KernelMap.of(landmarks.points, gamma)
        job.meanwhile(lambda: job.save_model("kernel_map", kernel_map))
        trials = [
            (*trial, error, trial[0] == len(landmarks.points))
            for trial in landmarks.trials
        ]
        schema = "length int, rms_error double, allowed_error double, chosen boolean"
        job.report("lengths", create_local_df(spark, schema, trials))
        rms_error = lit(landmarks.error).cast("double").alias("rms_error")
        return ensure_min_partitions(features.table).select(
            *PATIENT_KEYS, kernel_map.apply(vector_col).alias("features"), rms_error
        )


def flag_chain_cross_validation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folds: int = 5,
    cost: float = 1.0,
    kernel_error: float = Accuracy.error,
    seed: int = 42,
) -> DataFrame:
    """Cross-validate an imputer, scaler and kernel classifier pipeline, refitting every stage in each fold.

    Returns (target, pid, fold, label, input_length, margin, fold_auc) with the out-of-fold score for each lab order
    and labelled patient. Folds are stratified by splitting each class into `folds` contiguous pid ranges. Reports
    the ROC AUC per fold and saves each fitted pipeline as a single model that scores raw features.
    """
    with Job(spark, source, output) as job:
        summary_df = summarize_patients(readings(job).filter("split = 'train'"))
        patients_df = materialize(
            labelled_patients(job, summary_df).select(
                "pid", *SUMMARY_FEATURES, *LAB_TARGETS
            )
        )
        labels_df = to_long(
            patients_df, ["pid"], LAB_TARGETS, "target", label="int(`{}`)"
        ).dropna()
        folds_df = materialize(
            stratified_kfold(labels_df, ["pid"], "label", folds, by=["target"])
        )

        target_folds = list(product(LAB_TARGETS, range(folds)))
        fold_map_df = folds_df.groupBy("pid").agg(
            expr("map_from_entries(collect_list(struct(target, fold))) AS fold_of")
        )
        label_exprs = {
            f"{target}_fold_{fold}": f"IF(fold_of.{target} != {fold}, {target}, NULL)"
            for target, fold in target_folds
        }
        column_params = {
            "inputCols": SUMMARY_FEATURES,
            "keyCol": "pid",
            "rawPredictionCol": "margin",
        }
        estimator = KernelChain(
            **column_params, cost=cost, kernelError=kernel_error, seed=seed
        )
        train_df = materialize(
            ensure_min_partitions(
                replace_columns(patients_df.join(fold_map_df, "pid"), label_exprs)
            )
        )
        pipelines = [
            model.fitted()
            for model in estimator.fit(
                train_df, [{estimator.labelCol: name} for name in label_exprs]
            )
        ]
        job.meanwhile(
            lambda: [
                job.save_model(name, pipeline)
                for name, pipeline in zip(label_exprs, pipelines, strict=True)
            ]
        )

        pipeline_offsets = constant(
            {target: folds * i for i, target in enumerate(LAB_TARGETS)},
            "map<string, double>",
        )
        holdout_df = ensure_min_partitions(
            folds_df.join(patients_df.drop(*LAB_TARGETS), "pid")
        )
        scored_df = score_by_chain(
            holdout_df, pipelines, pipeline_offsets[col("target")] + col("fold")
        )
        scored_df = materialize(scored_df.drop(*SUMMARY_FEATURES))
        auc_df = materialize(
            roc_auc(
                scored_df.withColumnRenamed("margin", "score").dropna(),
                ["target", "fold"],
            )
        )
        target_folds_df = create_local_df(
            spark, "target string, fold int", target_folds
        )
        job.report("fold_auc", target_folds_df.join(auc_df, ["target", "fold"], "left"))
        # Safe to broadcast: one AUC row per target and fold, regardless of the number of patients.
        result_df = scored_df.join(broadcast(auc_df), ["target", "fold"], "left")
        return result_df.selectExpr(
            "target",
            "pid",
            "fold",
            "label",
            "input_length",
            "margin",
            "auc AS fold_auc",
        )
