"""Compare each job expressible in SQL with its reference query and check its physical plan for bottlenecks."""

import re

import pytest

from foldwise.cli import discover_jobs
from foldwise.plans import (
    class_vectors_sql,
    forecasts_sql,
    panels_sql,
    patient_features_sql,
    proteins_sql,
    readings_sql,
    regression_sql,
    sampling_sql,
    triplets_sql,
)
from tests.helpers import assert_same_table, get_physical_plan, run_sql

SQL_MODULES = (
    regression_sql,
    sampling_sql,
    readings_sql,
    patient_features_sql,
    panels_sql,
    forecasts_sql,
    class_vectors_sql,
    triplets_sql,
    proteins_sql,
)
SQL_BY_JOB = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in discover_jobs()
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, restored, tmp_path, name):
    result_df = discover_jobs()[name](spark, restored, tmp_path)
    plan = get_physical_plan(result_df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert_same_table(result_df.toArrow(), run_sql(SQL_BY_JOB[name], restored))


@pytest.mark.parametrize("name", ["stratified_folds"])
def test_job_matches_reference_sql_without_broadcast(
    spark, rough, tmp_path, without_broadcast, name
):
    assert_same_table(
        discover_jobs()[name](spark, rough, tmp_path).toArrow(),
        run_sql(SQL_BY_JOB[name], rough),
    )
