"""Three feature pipelines that convert sparse hourly readings into one imputed, scaled row per patient.

All transformers are fitted on the training split and applied to both splits. Fitted models and
features are checkpointed, and complete checkpoints are reused on restart.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.functions import constant, sql
from foldwise.operators.columns import numbered_names, to_long
from foldwise.operators.neighbours import impute_knn, nearest_donors
from foldwise.operators.profile import filter_by_availability
from foldwise.operators.scaling import (
    Chain,
    Standardizer,
    fit_imputer_and_standardizer,
    fit_standardizer,
)
from foldwise.operators.series import summarize_entities, unstack_steps
from foldwise.plans.job import Job, Source
from foldwise.plans.readings import (
    PATIENT_KEYS,
    TIME_ORDER_COLUMNS,
    TREND_SIGNALS,
    compute_patient_means,
    readings,
)
from foldwise.runtime import materialize
from foldwise.sources.schemas import SIGNALS

SUMMARY_FEATURES = (*SIGNALS, *[f"gradient_{name}" for name in TREND_SIGNALS])

# Mean features: the non-null fraction of patients a signal must exceed, and the number of KNN imputation donors.
MEAN_MIN_AVAILABILITY = 0.3
MEAN_DONORS = 3
# Per-step features: the same settings, with availability measured over hourly rows.
STEP_MIN_AVAILABILITY = 0.7
STEP_DONORS = 5
N_STEPS = 12


@dataclass(frozen=True)
class Features:
    """A feature table with split, pid and, for each of `names`, the final value and `raw_<name>` (null if missing)."""

    table: DataFrame
    names: list[str]


def _with_raw_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *PATIENT_KEYS,
        *map(sql.quoted, names),
        *[f"`{name}` AS `raw_{name}`" for name in names],
    )


def _filter_train(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def summarize_patients(readings_df: DataFrame) -> DataFrame:
    """Compute `n_rows` and the unimputed SUMMARY_FEATURES for each patient."""
    return summarize_entities(
        readings_df, PATIENT_KEYS, TIME_ORDER_COLUMNS, SIGNALS, TREND_SIGNALS, fill=True
    )


def summary_scaling(train_summary_df: DataFrame) -> Chain:
    """Fit a mean imputer followed by a standardizer. The scaler's columns are the features observed in training."""
    return fit_imputer_and_standardizer(train_summary_df, SUMMARY_FEATURES)


def summary_features(
    job: Job,
    signals: Sequence[str] = SIGNALS,
    trended: Sequence[str] = TREND_SIGNALS,
    fill: bool = True,
) -> Features:
    """Compute signal means and gradients of the `trended` signals, then mean-impute and scale them."""
    readings_df, trended = readings(job, signals), [
        name for name in trended if name in signals
    ]
    candidate_cols = [*signals, *[f"gradient_{name}" for name in trended]]
    get_summary = cache(
        lambda: materialize(
            summarize_entities(
                readings_df, PATIENT_KEYS, TIME_ORDER_COLUMNS, signals, trended, fill
            )
        )
    )

    def fit() -> Chain:
        return fit_imputer_and_standardizer(
            _filter_train(get_summary()), candidate_cols
        )

    scaling = job.fitted("summary_scaling", fit, offered=candidate_cols, fill=fill)
    feature_cols = scaling.stages[-1].columns
    features_df = job.stage(
        "summary_features",
        lambda: scaling.transform(_with_raw_columns(get_summary(), feature_cols)),
        by=["split"],
    )
    return Features(features_df, feature_cols)


def _fit_mean_standardizer(means_df: DataFrame) -> Standardizer:
    return fit_standardizer(
        _filter_train(means_df),
        filter_by_availability(_filter_train(means_df), SIGNALS, MEAN_MIN_AVAILABILITY),
    )


def _scale_and_impute_knn(
    unscaled_df: DataFrame, scaling: Standardizer, donors: int, span: int = 1
) -> DataFrame:
    scaled_df = scaling.transform(_with_raw_columns(unscaled_df, scaling.columns))
    return impute_knn(
        scaled_df,
        PATIENT_KEYS,
        _filter_train(scaled_df),
        "pid",
        scaling.columns,
        donors,
        span,
    )


def knn_features(job: Job) -> Features:
    """Compute the means of commonly measured signals, scale them and KNN-impute from the training patients."""
    readings_df = readings(job)
    get_means = cache(lambda: materialize(compute_patient_means(readings_df)))
    scaling = job.fitted("mean_scaling", lambda: _fit_mean_standardizer(get_means()))
    features_df = job.stage(
        "knn_features",
        lambda: _scale_and_impute_knn(get_means(), scaling, MEAN_DONORS),
        by=["split"],
    )
    return Features(features_df, scaling.columns)


def _step_names(signal: str) -> list[str]:
    return numbered_names(f"{signal}_", N_STEPS, start=0)


def wide_features(job: Job) -> Features:
    """Build one interpolated, scaled and KNN-imputed feature per frequently measured signal and time step."""
    readings_df = readings(job)
    time_varying_signals = [name for name in SIGNALS if name != "age"]
    signals = job.fitted(
        "step_signals",
        lambda: filter_by_availability(
            _filter_train(readings_df), time_varying_signals, STEP_MIN_AVAILABILITY
        ),
    )
    step_exprs = {
        name: f"{signal}[{step}]"
        for signal in signals
        for step, name in enumerate(_step_names(signal))
    }

    @cache
    def get_unscaled_features() -> DataFrame:
        series_df = unstack_steps(
            readings_df.select(*PATIENT_KEYS, *TIME_ORDER_COLUMNS, *signals),
            PATIENT_KEYS,
            TIME_ORDER_COLUMNS,
            signals,
            N_STEPS,
            fill=True,
        )
        return materialize(
            series_df.selectExpr(
                *PATIENT_KEYS,
                *[f"{expr} AS {name}" for name, expr in step_exprs.items()],
            )
        )

    scaling = job.fitted(
        "step_scaling",
        lambda: fit_standardizer(
            _filter_train(get_unscaled_features()), list(step_exprs)
        ),
    )

    def build_imputed_features() -> DataFrame:
        return _scale_and_impute_knn(
            get_unscaled_features(), scaling, STEP_DONORS, span=N_STEPS
        )

    return Features(
        job.stage("wide_features", build_imputed_features, by=["split"]),
        list(step_exprs),
    )


def patient_summary_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    signals: Sequence[str] = SIGNALS,
    trended: Sequence[str] = TREND_SIGNALS,
    fill: bool = True,
) -> DataFrame:
    """Compute imputed and scaled signal means and vital-sign gradients for each patient.

    Returns (split, pid, feature, raw, value), where `raw` is the value before imputation. The input must contain
    all `signals`. If `fill` is set, the `trended` signals are gap-filled first.
    """
    with Job(spark, source, output) as job:
        features = summary_features(job, signals, trended, fill)
        long_df = to_long(
            features.table,
            PATIENT_KEYS,
            features.names,
            "feature",
            raw="`raw_{}`",
            value="`{}`",
        )
        return long_df.selectExpr(
            *PATIENT_KEYS, "feature", "double(raw)", "double(value)"
        )


def patient_knn_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute scaled signal means per patient, imputing missing values from the three nearest training patients.

    Returns (split, pid, signal, value, imputed).
    """
    with Job(spark, source, output) as job:
        features = knn_features(job)
        long_df = to_long(
            features.table,
            PATIENT_KEYS,
            features.names,
            "signal",
            value="`{}`",
            imputed="`raw_{}` IS NULL",
        )
        return long_df.selectExpr(
            *PATIENT_KEYS, "signal", "double(value)", "boolean(imputed)"
        )


def patient_wide_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Interpolate, scale and impute each patient's first twelve time steps of the frequently measured signals.

    Returns (split, pid, signal, series, imputed), where `imputed` marks a series filled by KNN imputation.
    """
    with Job(spark, source, output) as job:
        features = wide_features(job)
        signals = [name.removesuffix("_0") for name in features.names[::N_STEPS]]
        series_template = f"array({sql.column_list(_step_names('{}'))})"
        long_df = to_long(
            features.table,
            PATIENT_KEYS,
            signals,
            "signal",
            series=series_template,
            imputed="`raw_{}_0` IS NULL",
        )
        return long_df.selectExpr(
            *PATIENT_KEYS, "signal", "cast(series AS array<double>)", "boolean(imputed)"
        )


def _find_donors_for_missing_means(
    job: Job, donors: int, effort: float | None
) -> DataFrame:
    means_df = materialize(compute_patient_means(readings(job)))
    scaling = _fit_mean_standardizer(means_df)
    scaled_df = scaling.transform(means_df)
    donors_df = nearest_donors(
        scaled_df,
        PATIENT_KEYS,
        _filter_train(scaled_df),
        "pid",
        scaling.columns,
        donors,
        effort=effort,
    )
    mean, stddev = (
        constant(stats, "map<string, double>")[col("feature")]
        for stats in (scaling.means, scaling.deviations)
    )
    unscaled_df = donors_df.withColumn(
        "donor_value", col("donor_values")[0] * stddev + mean
    ).drop("donor_values")
    return unscaled_df.withColumnsRenamed({"feature": "signal", "donor": "donor_pid"})


def patient_donors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    donors: int = MEAN_DONORS,
) -> DataFrame:
    """For each signal a patient is missing, find the nearest training patients with an observed value.

    Returns (split, pid, signal, donor_no, donor_pid, distance, donor_value) for auditing KNN imputation.
    """
    with Job(spark, source, output) as job:
        return _find_donors_for_missing_means(job, donors, effort=None)


def approx_patient_donors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    donors: int = MEAN_DONORS,
    effort: float = 2.0,
) -> DataFrame:
    """Approximate `patient_donors` by probing only the best candidate donor cells for each patient.

    Returns (split, pid, signal, donor_no, donor_pid, distance), with exact distances to approximate nearest neighbours.
    """
    with Job(spark, source, output) as job:
        return _find_donors_for_missing_means(job, donors, effort).drop("donor_value")
