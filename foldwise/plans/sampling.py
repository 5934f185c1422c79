"""Jobs that generate folds, batches, class weights and balanced training sets for downstream training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foldwise.operators import splits
from foldwise.operators.columns import to_long
from foldwise.operators.ordering import with_position
from foldwise.plans.job import Job, Source
from foldwise.sources.schemas import (
    BASIS_SAMPLES,
    BINARY_TARGETS,
    LAB_TARGETS,
    PATIENT_LABELS,
    RIDGE_SAMPLES,
    TRIPLET_LINES,
)


def unpivot_flag_labels(labels_df: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Unpivot binary targets to (pid, target, label) rows. Labels other than 0 or 1 become null."""
    return to_long(
        labels_df,
        ["pid"],
        target_cols,
        "target",
        label="IF(`{}` IN (0, 1), int(`{}`), NULL)",
    )


def ordered_folds(
    spark: SparkSession, source: Source, output: str | None = None, *, folds: int = 10
) -> DataFrame:
    """Assign each row its position in the file and its consecutive, block and strided folds."""
    with Job(spark, source, output) as job:
        return with_position(
            job.read(RIDGE_SAMPLES).select("line_no"), ["line_no"]
        ).select(
            "line_no",
            "place",
            splits.consecutive_fold(folds).alias("consecutive_fold"),
            splits.block_fold(folds).alias("block_fold"),
            splits.strided_fold(folds).alias("strided_fold"),
        )


def repeated_shuffled_folds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    folds: int = 10,
    repeats: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Assign rows to folds of exact sizes, reshuffling for each repeat. Returns (id, repeat_no, fold, fold_size)."""
    with Job(spark, source, output) as job:
        return splits.repeated_kfold(
            job.read(BASIS_SAMPLES).select("id"), "id", folds, repeats, seed
        )


def stratified_folds(
    spark: SparkSession, source: Source, output: str | None = None, *, folds: int = 10
) -> DataFrame:
    """Assign patients, ordered by pid, to stratified folds that preserve each binary target's class proportions.

    Returns (target, pid, label, fold, fold_size).
    """
    with Job(spark, source, output) as job:
        labelled_df = unpivot_flag_labels(
            job.read(PATIENT_LABELS), BINARY_TARGETS
        ).filter("label IS NOT NULL")
        class_counts_df = splits.with_class_balance(
            labelled_df, "pid", "label", ["target"]
        )
        fold_size_expr = f"{splits.fold_size(folds, 'positives')} + {splits.fold_size(folds, 'negatives')} AS fold_size"
        folds_df = splits.stratified_kfold(
            class_counts_df, ["pid"], "label", folds, ["target"]
        )
        return folds_df.selectExpr("target", "pid", "label", "fold", fold_size_expr)


def balanced_label_weights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Measure each binary target's class imbalance and assign each patient a balanced class weight.

    Returns (target, pid, label, class_count, weight, positive_share, positive_weight).
    """
    with Job(spark, source, output) as job:
        labelled_df = unpivot_flag_labels(
            job.read(PATIENT_LABELS), BINARY_TARGETS
        ).filter("label IS NOT NULL")
        weighted_df = splits.with_balanced_weights(
            labelled_df, "pid", "label", ["target"]
        )
        return weighted_df.select(
            "target",
            "pid",
            "label",
            "class_count",
            "weight",
            "positive_share",
            "positive_weight",
        )


def undersampled_training_sets(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    holdout: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Hold out a fraction of patients, then undersample the majority class of each lab target among the rest.

    Returns (target, pid, label, role), where `role` is 'holdout', 'unlabelled', 'kept' or 'dropped'.
    """
    with Job(spark, source, output) as job:
        labels_df = job.read(PATIENT_LABELS)
        is_holdout = splits.holdout_split(labels_df, "pid", holdout, seed)
        unpivoted_df = unpivot_flag_labels(labels_df, LAB_TARGETS).select(
            "target", "pid", "label"
        )
        is_eligible = ~is_holdout & col("label").isNotNull()
        sampled_df = splits.undersample(
            unpivoted_df.filter(is_eligible), "pid", "label", seed, ["target"]
        )
        excluded_df = unpivoted_df.filter(~is_eligible).withColumn(
            "role", when(is_holdout, "holdout").otherwise("unlabelled")
        )
        return excluded_df.unionByName(
            sampled_df.selectExpr(
                "target", "pid", "label", "IF(kept, 'kept', 'dropped') AS role"
            )
        )


def epoch_batches(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    epochs: int = 8,
    train_batch_size: int = 128,
    test_batch_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Assign rows to training batches, reshuffled every epoch, and to inference batches in file order.

    Returns (line_no, epoch, split, place, batch_no, n_batches); test lines have epoch 0.
    """
    with Job(spark, source, output) as job:
        lines_df = job.read(TRIPLET_LINES).select("line_no", "split")
        test_future = job.meanwhile(
            lambda: splits.assign_batches(
                lines_df.filter("split = 'test'"), "line_no", test_batch_size
            )
        )
        train_df = splits.assign_batches(
            lines_df.filter("split = 'train'"),
            "line_no",
            train_batch_size,
            epochs,
            seed,
        )
        return train_df.unionByName(test_future.result()).select(
            "line_no", "epoch", "split", "place", "batch_no", "n_batches"
        )
