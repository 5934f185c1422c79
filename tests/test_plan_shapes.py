"""Test the query plan properties that let jobs scale to large and skewed tables."""

import re

import pandas as pd
from pyspark.sql.functions import spark_partition_id

from foldwise.operators.splits import holdout_split, kfold, repeated_kfold
from foldwise.plans.forecasts import forecast_confusion
from foldwise.plans.readings import patient_filled_series, signal_correlations
from tests.helpers import load, get_physical_plan


def test_skewed_patient_is_spread_across_partitions(spark, small, tmp_path):
    hours = load(small, "patient_hours")
    hours.assign(pid=hours.pid.where(hours.split == "test", 0)).to_parquet(
        tmp_path / "patient_hours.parquet"
    )
    filled_df = patient_filled_series(spark, tmp_path).select(
        "pid", spark_partition_id().alias("task")
    )
    filled_pdf = filled_df.toArrow().to_pandas()
    partition_counts = pd.crosstab(filled_pdf.task, filled_pdf.pid == 0)
    assert (
        len(partition_counts) > 1
        and partition_counts[True].max() < 2 * partition_counts[True].mean()
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(patient_filled_series(spark, tiny)),
    )
    assert scans and all(len(columns.split(",")) == 9 for columns in scans)
    assert "EqualTo(split,train)" in get_physical_plan(signal_correlations(spark, tiny))


def test_holdout_split_and_ordered_kfold_do_not_shuffle(spark):
    df = spark.range(5000)
    assert "Exchange" not in get_physical_plan(kfold(df, ["id"], 10))
    assert "Exchange" not in get_physical_plan(
        df.where(holdout_split(df, "id", 0.2, seed=0))
    )


def test_repeated_kfold_shuffles_once_before_exploding_rows(spark):
    plan = get_physical_plan(
        repeated_kfold(spark.range(5000), "id", 10, repeats=10_000, seed=0)
    )
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_forecast_confusion_partially_aggregates_before_shuffle(spark, tiny):
    plan_above_generate = get_physical_plan(forecast_confusion(spark, tiny)).split(
        "Generate"
    )[0]
    assert "partial_count" in plan_above_generate.rsplit("Exchange", 1)[1]
