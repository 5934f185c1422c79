"""Spark session utilities for shared storage, parallelism and small DataFrames."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Minimum rows to justify using a core, and target maximum per task before scheduling more tasks than cores.
ROWS_PER_TASK = (500, 200_000)

# Optional settings for a session dedicated to these jobs, which run many short queries.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so keep generated methods within this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="foldwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/foldwise-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks per stage that the session is configured for."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    shuffle_partitions = aqe_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def choose_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Choose a shuffle partition count for `n_rows`: up to one per core, growing to `parallelism` for large inputs."""
    n_cores = min(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK[0])
    return max(min(n_rows // ROWS_PER_TASK[1], parallelism(spark)), n_cores, 2)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan or checkpoint across all cores if it has too few partitions.

    Use before expensive per-row operations. Inputs with more partitions than cores are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model weights, that can be read without launching tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a parameter table to the driver, raising ValueError if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"there are more than {limit:,} {description}")
    return rows
