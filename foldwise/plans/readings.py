"""Jobs for hourly ICU readings: ingestion, ordering, imputation, profiling and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lit

from foldwise.functions import sql
from foldwise.operators import profile, series
from foldwise.operators.columns import cast_labels, non_finite_to_null
from foldwise.operators.joins import attach_labels, find_unmatched_keys
from foldwise.operators.ordering import get_first_occurrences, with_position
from foldwise.operators.scaling import impute_median
from foldwise.plans.job import Job, Source
from foldwise.runtime import materialize, create_local_df
from foldwise.sources.delimited import write_csv
from foldwise.sources.schemas import (
    PATIENT_HOURS,
    PATIENT_LABELS,
    SIGNALS,
    TARGETS,
    VITALS,
    patient_hours,
)

# A pid is only unique within a split. Each patient's rows are ordered by hour, then by input order.
PATIENT_KEYS = ("split", "pid")
TIME_ORDER_COLUMNS = ("hour_no", "line_no")
# Vital signs that are forward-filled and differenced.
TREND_SIGNALS = ("rrate", "heartrate", "abpm", "abpd", "spo2")

MEDIAN_RANK_ERROR = 0.0002


def readings(job: Job, signals: Sequence[str] = SIGNALS) -> DataFrame:
    """Load the hourly readings for the given signals, replacing non-finite values with null."""
    return non_finite_to_null(job.read(patient_hours(signals)), signals)


def compute_patient_means(readings_df: DataFrame) -> DataFrame:
    """Return `n_rows` and the mean of each signal per patient."""
    return series.entity_mean(readings_df, PATIENT_KEYS, SIGNALS)


def report_unmatched(job: Job, train_df: DataFrame, labels_df: DataFrame) -> None:
    """Report the pids that have readings but no labels, or labels but no readings."""
    job.report(
        "unmatched_patients",
        find_unmatched_keys(train_df, labels_df, "pid", "no labels", "no readings"),
    )


def export_readings_csv(readings_df: DataFrame, folder: str) -> None:
    """Write readings as CSV with headers, partitioned by split, preserving precision, nulls and non-finite values."""
    write_csv(readings_df, folder, partition_by=["split"])


def ingest_readings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load hourly readings, usually from CSV files, normalising all missing-value markers to null.

    Returns (line_no, split, pid, hour_no, signals, n_present). An invalid header fails the job,
    and malformed lines are quarantined.
    """
    with Job(spark, source, output) as job:
        signals_df = readings(job).selectExpr(
            "line_no",
            *PATIENT_KEYS,
            "hour_no",
            f"array({sql.column_list(SIGNALS)}) AS signals",
        )
        return signals_df.selectExpr("*", "size(array_compact(signals)) AS n_present")


def patient_input_order(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Index each split's patients by first occurrence and by pid, so results can be restored to file order.

    Returns (split, pid, n_rows, first_line_no, input_place, sorted_place).
    """
    with Job(spark, source, output) as job:
        patients_df = get_first_occurrences(
            job.read(PATIENT_HOURS), PATIENT_KEYS, "line_no"
        )
        for order_col, position_col in {
            "first_line_no": "input_place",
            "pid": "sorted_place",
        }.items():
            indexed_df = with_position(materialize(patients_df), [order_col], ["split"])
            patients_df = indexed_df.withColumnRenamed("place", position_col).drop(
                "group_size"
            )
        return patients_df


def patient_filled_series(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Index each patient's time steps, fill missing values in five vital signs, and compute first differences.

    Returns (line_no, split, pid, step, carried, filled, change). `carried` is forward-filled only, so it
    matches what a live monitor would see; `filled` also backfills leading nulls from later values.
    """
    expr_builders = {
        "carried": series.carried_value,
        "filled": series.filled_value,
        "change": series.filled_change,
    }
    with Job(spark, source, output) as job:
        readings_df = readings(job).select(
            *PATIENT_KEYS, *TIME_ORDER_COLUMNS, *TREND_SIGNALS
        )
        return series.with_nearest_measurements(
            readings_df, PATIENT_KEYS, TIME_ORDER_COLUMNS, TREND_SIGNALS
        ).selectExpr(
            "line_no",
            *PATIENT_KEYS,
            "step",
            *[
                f"array({', '.join(map(build_expr, TREND_SIGNALS))}) AS {name}"
                for name, build_expr in expr_builders.items()
            ],
        )


def patient_interpolated_series(
    spark: SparkSession, source: Source, output: str | None = None, *, limit: int = 12
) -> DataFrame:
    """Linearly interpolate missing values in the six vital signs, up to `limit` steps from a measurement."""
    with Job(spark, source, output) as job:
        readings_df = readings(job).select(*PATIENT_KEYS, *TIME_ORDER_COLUMNS, *VITALS)
        return series.interpolate(
            readings_df, PATIENT_KEYS, TIME_ORDER_COLUMNS, VITALS, limit
        ).select("line_no", *PATIENT_KEYS, "step", *VITALS)


def median_imputed_vitals(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Impute missing hourly vital signs in both splits with the exact training median, counting them in `n_gaps`."""
    with Job(spark, source, output) as job:
        readings_df = job.read(PATIENT_HOURS).selectExpr(
            "line_no", "split", *VITALS, f"{sql.non_finite_count(VITALS)} AS n_gaps"
        )
        imputer = impute_median(readings_df.filter("split = 'train'"), VITALS)
        job.save_model("median_imputer", imputer)
        vital_exprs = [
            f"double(NULL) AS {name}" if name in imputer.dropped else name
            for name in VITALS
        ]
        return imputer.transform(readings_df).selectExpr(
            "line_no", "split", *vital_exprs, "n_gaps"
        )


def approx_signal_medians(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Approximate each signal's training median in a single scan. Returns (signal, n_present, n_gaps, median)."""
    with Job(spark, source, output) as job:
        train_df = readings(job).filter("split = 'train'")
        medians_df = profile.approx_medians(train_df, SIGNALS, MEDIAN_RANK_ERROR)
        signals_df = create_local_df(spark, "feature string", zip(SIGNALS)).join(
            medians_df, "feature", "left"
        )
        missing_count_expr = f"{train_df.count()} - n_present AS n_gaps"
        return signals_df.fillna({"n_present": 0}).selectExpr(
            "feature AS signal", "n_present", missing_count_expr, "median"
        )


def signal_profile(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    row_share: float = 0.75,
    patient_share: float = 0.3,
) -> DataFrame:
    """Profile each signal's availability and variance per split, at row level and patient level.

    `kept` is true if the signal's non-null fraction in the training split exceeds that level's threshold.
    """
    with Job(spark, source, output) as job:
        readings_df = readings(job)
        row_stats_df, patient_stats_df = (
            profile.column_stats(df, SIGNALS, ["split"]).withColumns(
                {"level": lit(level), "least": lit(threshold)}
            )
            for level, df, threshold in (
                ("row", readings_df, row_share),
                ("patient", compute_patient_means(readings_df), patient_share),
            )
        )
        exceeds_threshold = expr(
            "bool_or(split = 'train' AND availability > least)"
        ).over(Window.partitionBy("level", "feature"))
        return row_stats_df.unionByName(patient_stats_df).select(
            "split",
            "level",
            col("feature").alias("signal"),
            *("n_units", "n_present", "availability", "mean", "variance", "deviation"),
            exceeds_threshold.alias("kept"),
        )


def signal_correlations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Correlate per-patient means for each pair of signals, using the training patients that have both.

    Returns (signal_a, signal_b, n_patients, correlation).
    """
    with Job(spark, source, output) as job:
        correlations_df = profile.correlation_matrix(
            compute_patient_means(readings(job).filter("split = 'train'")), SIGNALS
        )
        return correlations_df.toDF("signal_a", "signal_b", "n_patients", "correlation")


def feature_screening(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    least_share: float = 0.1,
    most_correlation: float = 0.6,
    least_variance: float = 1.0,
) -> DataFrame:
    """Select features using the training patients' means, and write both splits with only those signals.

    Returns (signal, availability, variance, verdict, correlated_with). `verdict` is the first match among
    'rare', 'correlated' (with an earlier signal that is not rare), 'flat' (low variance) and 'kept'.
    """
    with Job(spark, source, output) as job:
        means_df = materialize(compute_patient_means(readings(job)))
        train_df = means_df.filter("split = 'train'")
        stats = profile.column_stats(train_df, SIGNALS).collect()
        availability, variances = (
            {row.feature: row[metric] for row in stats}
            for metric in ("availability", "variance")
        )
        candidates = [
            name for name in SIGNALS if availability.get(name, 0) > least_share
        ]
        correlated_with = profile.find_redundant_columns(
            train_df, candidates, most_correlation
        )
        high_variance_signals = profile.filter_by_variance(
            train_df, candidates, least_variance
        )

        def classify_signal(name: str) -> str:
            if name not in candidates:
                return "rare"
            if name in correlated_with:
                return "correlated"
            return "kept" if name in high_variance_signals else "flat"

        job.write(
            means_df.select(
                *PATIENT_KEYS,
                *[name for name in SIGNALS if classify_signal(name) == "kept"],
            ),
            "screened_means",
        )
        rows = [
            (
                name,
                availability.get(name),
                variances.get(name),
                classify_signal(name),
                correlated_with.get(name),
            )
            for name in SIGNALS
        ]
        schema = "signal string, availability double, variance double, verdict string, correlated_with string"
        return create_local_df(spark, schema, rows)


def patient_training_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join each training patient's signal means to their labels, truncating the labels to integers.

    Returns (pid, n_rows, features, targets) and reports unmatched pids from either side of the join.
    """
    with Job(spark, source, output) as job:
        train_df = readings(job).filter("split = 'train'")
        labels_df = job.read(PATIENT_LABELS)
        report_unmatched(job, train_df, labels_df)
        return attach_labels(
            compute_patient_means(train_df), cast_labels(labels_df, TARGETS), "pid"
        ).selectExpr(
            "pid",
            "n_rows",
            f"array({sql.column_list(SIGNALS)}) AS features",
            f"array({sql.column_list(TARGETS)}) AS targets",
        )
