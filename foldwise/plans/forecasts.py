"""Validation, scoring and export of externally submitted forecasts for the labelled patients.

Duplicate rows count once. A forecast is joined to the label with the same pid and target if both are finite
and, for a binary target, the label is 0 or 1. A binary forecast above 0.5 predicts class 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from foldwise.functions import constant, sql
from foldwise.models.calibration import calibrate
from foldwise.operators import metrics, roc
from foldwise.operators.columns import replace_columns, to_long
from foldwise.operators.joins import (
    Lookup,
    align_predictions,
    join_ground_truth,
    to_pairs,
)
from foldwise.operators.ordering import with_running_sums, with_position
from foldwise.plans.job import Job, Source
from foldwise.runtime import materialize
from foldwise.sources.archives import read_zipped_csv, write_zipped_csv
from foldwise.sources.files import write_table
from foldwise.sources.schemas import (
    BINARY_TARGETS,
    LAB_TARGETS,
    PATIENT_FORECASTS,
    PATIENT_LABELS,
    SEPSIS_TARGET,
    TARGETS,
    VITAL_TARGETS,
)

SUBMISSION_KEY = "submission_id"
SUBMISSION_TARGET_KEYS = (SUBMISSION_KEY, "target")

# The three equally weighted components of a submission's score, and the targets that each one averages.
SCORE_PARTS = {
    "lab_auc": LAB_TARGETS,
    "sepsis_auc": (SEPSIS_TARGET,),
    "vitals_score": VITAL_TARGETS,
}


def _load_forecasts_and_labels(job: Job) -> tuple[DataFrame, DataFrame]:
    return job.read(PATIENT_FORECASTS).distinct(), job.read(PATIENT_LABELS)


def _pairs(
    job: Job, binary_targets: Sequence[str] = (), values: Sequence[str] = ()
) -> DataFrame:
    return align_predictions(
        *_load_forecasts_and_labels(job),
        "pid",
        binary_targets,
        values,
        [SUBMISSION_KEY],
    )


def _deduplicate_and_join_labels(
    forecasts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Deduplicate forecasts, join the ground truth and materialize, adding a `copies` count and a `labelled` flag."""
    deduplicated_df = forecasts_df.groupBy(*forecasts_df.columns).agg(
        count("*").alias("copies")
    )
    return materialize(
        join_ground_truth(
            deduplicated_df,
            labels_df,
            "pid",
            BINARY_TARGETS,
            VITAL_TARGETS,
            mark="labelled",
        )
    )


def _compute_target_scores(matched: DataFrame) -> DataFrame:
    binary_df, vitals_df = (
        to_pairs(matched, [SUBMISSION_KEY, "pid"], targets)
        for targets in (BINARY_TARGETS, VITAL_TARGETS)
    )
    return metrics.target_scores(binary_df, vitals_df, [SUBMISSION_KEY])


def _compute_composite_score(scores_df: DataFrame) -> DataFrame:
    """Compute SCORE_PARTS and `score`, rescaling vital targets to 0.5 + 0.5 * max(0, R-squared) to match the AUC range."""
    quality = col("quality")
    is_vital = col("target").isin(*VITAL_TARGETS) & quality.isNotNull()
    rescaled = when(is_vital, 0.5 + 0.5 * greatest(quality, lit(0.0))).otherwise(
        quality
    )
    return metrics.composite_score(
        scores_df.withColumn("quality", rescaled), SCORE_PARTS, [SUBMISSION_KEY]
    )


def _compute_coverage(matched: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Count each submission's rows, duplicates, invalid values, and matched, unknown and missing pids."""
    out_of_range = " + ".join(
        f"int({sql.is_finite(target)} AND {target} NOT BETWEEN 0 AND 1)"
        for target in BINARY_TARGETS
    )
    agg_exprs = (
        "sum(copies) AS n_rows",
        "sum(copies - 1) AS n_repeats",
        "count_if(labelled) AS n_matched",
        "count_if(NOT labelled) AS n_unknown",
        f"{labels_df.count()} - count_if(labelled) AS n_missing",
        f"sum({sql.non_finite_count(TARGETS)}) AS n_gaps",
        f"sum({out_of_range}) AS n_out_of_range",
    )
    return matched.groupBy(SUBMISSION_KEY).agg(*map(expr, agg_exprs))


def _find_unmatched_pids(
    matched: DataFrame, coverage_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return (submission_id, pid, reason) for pids absent from the labels ('unknown') or a submission ('missing').

    Only submissions whose coverage counts show missing pids are checked against the full set of labels.
    """
    incomplete_df = materialize(
        coverage_df.filter("n_missing > 0").select(SUBMISSION_KEY)
    )
    submission_lookup = Lookup.of(
        with_position(incomplete_df, [SUBMISSION_KEY]).drop("group_size"), ["place"], 8
    )
    positions_expr = (
        f"explode(sequence(0L, {max(incomplete_df.count(), 1) - 1}L)) AS place"
    )
    expected_df = submission_lookup.attach(
        labels_df.selectExpr("pid", positions_expr), ["pid"]
    )
    missing_df = expected_df.join(
        matched, [SUBMISSION_KEY, "pid"], "left_anti"
    ).selectExpr(SUBMISSION_KEY, "pid", "'missing'")
    return (
        matched.filter("NOT labelled")
        .selectExpr(SUBMISSION_KEY, "pid", "'unknown' AS reason")
        .union(missing_df)
    )


def _match_and_check_coverage(job: Job) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated forecasts joined to labels and their coverage counts, and report unmatched pids."""
    labels_df = job.read(PATIENT_LABELS)
    matched = _deduplicate_and_join_labels(job.read(PATIENT_FORECASTS), labels_df)
    coverage_df = _compute_coverage(matched, labels_df)
    report_path = job.path("reports", "unmatched_pids")
    job.meanwhile(
        lambda: write_table(
            _find_unmatched_pids(matched, coverage_df, labels_df), report_path
        )
    )
    return matched, coverage_df


def submission_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check before scoring that each submission covers exactly the labelled patients, once each, with valid values.

    Returns a count for each error type and a `valid` flag, and reports the unknown and missing pids.
    """
    error_cols = ("n_repeats", "n_unknown", "n_missing", "n_gaps", "n_out_of_range")
    with Job(spark, source, output) as job:
        _, coverage_df = _match_and_check_coverage(job)
        valid_expr = f"greatest({', '.join(error_cols)}) = 0 AS valid"
        return coverage_df.selectExpr(
            SUBMISSION_KEY,
            "n_rows",
            "n_repeats",
            "n_matched",
            *error_cols[1:],
            valid_expr,
        )


def submission_score(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score every submission as the mean of three components: lab orders, sepsis and vital signs.

    Returns (submission_id, patients, lab_auc, sepsis_auc, vitals_score, score); a metric is null if any
    of its targets cannot be scored. Submissions and labels may be tables, CSV or zipped CSV.
    """
    with Job(spark, source, output) as job:
        matched, coverage_df = _match_and_check_coverage(job)
        patient_counts_df = coverage_df.selectExpr(
            SUBMISSION_KEY, "n_matched AS patients"
        )
        return patient_counts_df.join(
            _compute_composite_score(_compute_target_scores(matched)),
            SUBMISSION_KEY,
            "left",
        )


def submission_self_check(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run pre-submission data quality checks on each target column. No labels are required.

    Returns (submission_id, target, n_rows, n_gaps, n_out_of_range, n_negative, n_positive, verdict); the last three
    counts are null for vital targets. The verdict is the first match among 'empty', 'constant', 'one_sided'
    (a binary target with only one predicted class), 'gaps', 'out_of_range' and 'ok'.
    """
    binary_conditions = {
        "n_out_of_range": "score < 0 OR score > 1",
        "n_negative": "score <= 0.5",
        "n_positive": "score > 0.5",
    }
    verdict_expr = """CASE
        WHEN n_gaps = n_rows THEN 'empty'
        WHEN is_constant THEN 'constant'
        WHEN least(n_negative, n_positive) = 0 THEN 'one_sided'
        WHEN n_gaps > 0 THEN 'gaps'
        WHEN n_out_of_range > 0 THEN 'out_of_range'
        ELSE 'ok'
    END AS verdict"""
    with Job(spark, source, output) as job:
        long_df = to_long(
            job.read(PATIENT_FORECASTS).distinct(),
            [SUBMISSION_KEY],
            TARGETS,
            "target",
            score=sql.finite("{}"),
        )
        is_binary = col("target").isin(*BINARY_TARGETS)
        counts_df = long_df.groupBy(*SUBMISSION_TARGET_KEYS).agg(
            expr("count(*) AS n_rows"),
            expr("count_if(score IS NULL) AS n_gaps"),
            *[
                when(is_binary, count_if(expr(condition))).alias(name)
                for name, condition in binary_conditions.items()
            ],
            expr("min(score) = max(score) AS is_constant"),
        )
        return counts_df.selectExpr("*", verdict_expr).drop("is_constant")


def submission_zip_exchange(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export each submission as zipped CSV with three decimal places, then read it back.

    Returns (submission_id, pid, the 15 targets, n_empty).
    """
    with Job(spark, source, output) as job:
        write_zipped_csv(
            job.read(PATIENT_FORECASTS).distinct(),
            "pid",
            job.path("archives"),
            folder_by=SUBMISSION_KEY,
        )
        loaded_df, _ = read_zipped_csv(
            spark, PATIENT_FORECASTS, job.path("archives"), folder_by=SUBMISSION_KEY
        )
        return loaded_df.selectExpr("*", f"{sql.non_finite_count(TARGETS)} AS n_empty")


def best_forecast_assembly(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Select the best submission for each target and combine their forecasts into one row per pid.

    Returns (pid, the 15 targets, winners). Submissions are ranked by ROC AUC for binary targets and by
    R-squared for vital targets.
    """
    with Job(spark, source, output) as job:
        matched = _deduplicate_and_join_labels(
            job.read(PATIENT_FORECASTS), job.read(PATIENT_LABELS)
        )
        best_df = metrics.select_best_candidate(
            _compute_target_scores(matched), SUBMISSION_KEY, ["target"]
        )
        best_ids = dict(best_df.select("target", SUBMISSION_KEY).collect())
        agg_exprs = [
            expr(
                f"max(IF({SUBMISSION_KEY} = {best_ids.get(name, 'NULL')}, {sql.finite(name)}, NULL)) AS {name}"
            )
            for name in TARGETS
        ]
        combined_df = matched.groupBy("pid").agg(*agg_exprs)
        return combined_df.withColumn(
            "winners",
            constant([best_ids.get(name) for name in TARGETS], "array<bigint>"),
        )


def forecast_regression_errors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute squared error and R-squared for every submission and vital target that has forecast-label pairs."""
    with Job(spark, source, output) as job:
        return metrics.regression_error(
            _pairs(job, values=VITAL_TARGETS), SUBMISSION_TARGET_KEYS
        )


def forecast_auc(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC and class counts per submission and binary target."""
    with Job(spark, source, output) as job:
        forecasts_df, labels_df = _load_forecasts_and_labels(job)
        auc_df = roc.roc_auc(
            align_predictions(
                forecasts_df, labels_df, "pid", BINARY_TARGETS, by=[SUBMISSION_KEY]
            ),
            SUBMISSION_TARGET_KEYS,
        )
        expected_df = (
            forecasts_df.select(SUBMISSION_KEY)
            .distinct()
            .withColumn("target", explode(lit(list(BINARY_TARGETS))))
        )
        return expected_df.join(auc_df, list(SUBMISSION_TARGET_KEYS), "left").fillna(
            0, ["positives", "negatives"]
        )


def approx_forecast_auc(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Approximate the ROC curve (for plotting) and AUC per submission and binary target, without ranking scores."""
    with Job(spark, source, output) as job:
        forecasts_df, labels_df = _load_forecasts_and_labels(job)
        pairs_df = align_predictions(
            materialize(forecasts_df),
            labels_df,
            "pid",
            BINARY_TARGETS,
            by=[SUBMISSION_KEY],
        )
        return roc.approx_roc(pairs_df, "pid", SUBMISSION_TARGET_KEYS)


def forecast_roc_curves(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the full ROC curve per submission and binary target, with the cumulative AUC at each point."""
    with Job(spark, source, output) as job:
        return roc.roc_curve(_pairs(job, BINARY_TARGETS), SUBMISSION_TARGET_KEYS)


def forecast_confusion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per submission and binary target."""
    with Job(spark, source, output) as job:
        return metrics.f1_score(_pairs(job, BINARY_TARGETS), SUBMISSION_TARGET_KEYS)


def forecast_class_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, and their two averages, per submission and binary target."""
    with Job(spark, source, output) as job:
        return metrics.classification_report(
            _pairs(job, BINARY_TARGETS), SUBMISSION_TARGET_KEYS
        )


def forecast_log_loss(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute unweighted and class-weighted log loss per submission and binary target."""
    with Job(spark, source, output) as job:
        return metrics.log_loss(_pairs(job, BINARY_TARGETS), SUBMISSION_TARGET_KEYS)


def forecast_batch_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batch_size: int = 256,
) -> DataFrame:
    """Compare the overall F1 with the batch-averaged F1 a training log would show, over all batches and the first ten."""
    with Job(spark, source, output) as job:
        joined_df = join_ground_truth(
            *_load_forecasts_and_labels(job), "pid", BINARY_TARGETS
        ).drop(*VITAL_TARGETS)
        # Number the pairs of all binary targets before unpivoting, so each row is sorted once rather than per target.
        indicators = {
            f"{target}_pairs": f"int(true_{target} IS NOT NULL)"
            for target in BINARY_TARGETS
        }
        indexed_df = with_running_sums(
            replace_columns(materialize(joined_df), indicators),
            [SUBMISSION_KEY],
            ["pid"],
            list(indicators),
        )
        batch_no = f"({{}}_pairs_running - 1) div {batch_size}"
        pairs_df = to_long(
            indexed_df,
            [SUBMISSION_KEY],
            BINARY_TARGETS,
            "target",
            label="true_{}",
            score="{}",
            batch_no=batch_no,
        )
        summary_df = metrics.batch_summary(
            pairs_df.filter("label IS NOT NULL"), leading=10, by=SUBMISSION_TARGET_KEYS
        )
        return summary_df.withColumnRenamed("leading_f1", "first_ten_f1")


def forecast_calibration(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit a sigmoid that maps raw scores to calibrated probabilities per submission and binary target."""
    with Job(spark, source, output) as job:
        return calibrate(_pairs(job, BINARY_TARGETS), SUBMISSION_TARGET_KEYS)
