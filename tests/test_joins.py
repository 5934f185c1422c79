from pyspark.sql.functions import spark_partition_id

from foldwise.operators.joins import (
    Lookup,
    align_predictions,
    pivot_predictions,
    find_unmatched_keys,
)
from foldwise.runtime import create_local_df
from tests.helpers import get_physical_plan


def test_small_lookup_table_is_broadcast(spark):
    lookup = Lookup.of(
        spark.range(10).selectExpr("id AS item", "id * 2 AS twice"), ["item"], 8
    )
    plan = get_physical_plan(
        lookup.attach(spark.range(100).selectExpr("id", "id % 20 AS item"), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_skewed_join_key_is_spread_across_partitions_without_losing_rows(
    spark, without_broadcast
):
    lookup = Lookup.of(
        spark.range(500).selectExpr("id AS item", "id * 2 AS twice"), ["item"], 8
    )
    df = spark.range(8000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 99 THEN id % 1000 END AS item"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = (
            lookup.attach(df, ["id"], "left")
            .withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(joined.id) == list(range(8000))
    assert joined.twice.equals((2 * joined.item).where(joined.item < 500))
    assert joined.task.value_counts().max() < 8000 / 3


def test_align_predictions_requires_finite_values_and_valid_binary_labels(spark):
    schema = "pid int, flag double, vital double"
    labels_df = create_local_df(
        spark,
        schema,
        [(1, 1.0, 5.0), (2, -1.0, float("nan")), (3, 0.0, 2.0), (4, 0.0, 0.0)],
    )
    predictions_df = create_local_df(
        spark,
        schema,
        [(1, 0.9, 4.0), (2, 0.1, 1.0), (3, float("inf"), -1.0), (5, 0.0, 0.0)],
    )
    aligned_df = align_predictions(
        predictions_df, labels_df, "pid", ["flag"], ["vital"]
    )
    assert sorted(
        pivot_predictions(aligned_df, ["pid"], ["flag", "vital"]).collect()
    ) == [(1, 0.9, 4.0), (3, None, -1.0)]
    unmatched_df = find_unmatched_keys(
        predictions_df, labels_df, "pid", "unknown", "missing"
    )
    assert sorted(unmatched_df.collect()) == [(4, "missing"), (5, "unknown")]
