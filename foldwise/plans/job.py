"""Shared job infrastructure: input resolution, output layout and checkpointing.

In its output directory, a job writes `rejected/<name>` for rejected rows, `reports/<name>`,
`models/<name>`, `stages/<name>` for checkpoints that can be reused on restart, and its final outputs.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache, partial
from typing import Any, Self

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.functions import sql
from foldwise.runtime import fresh_folder
from foldwise.sources import files
from foldwise.sources.model_store import load_model, save_model
from foldwise.sources.schemas import TableSchema
from foldwise.sources.tables import read_table, reads_hidden_files

# A directory of tables stored by name, or a mapping from table name to one or more paths.
Source = str | os.PathLike | Mapping[str, str | Sequence[str]]

TABLE_SUFFIXES = (".parquet", "", ".csv", ".zip", ".txt")
SCHEMA_FILE = "_schema.json"
SIDE_OUTPUT_WRITERS = 4

log = logging.getLogger(__name__)


def resolve_table_paths(
    spark: SparkSession, source: Source, table: TableSchema
) -> list[str]:
    """Return the input paths for a table."""
    if isinstance(source, Mapping):
        if table.name not in source:
            raise FileNotFoundError(f"no path is given for the table {table.name}")
        paths = source[table.name]
        return [
            os.fspath(path).rstrip("/")
            for path in ([paths] if isinstance(paths, str | os.PathLike) else paths)
        ]
    for suffix in TABLE_SUFFIXES:
        path = f"{os.fspath(source).rstrip('/')}/{table.name}{suffix}"
        if files.exists(spark, path):
            return [path]
    raise FileNotFoundError(f"{source} holds no table {table.name}")


def fingerprint_function(function: Callable | None) -> str | None:
    """Hash a user-supplied function for use as a stage setting, so that changing it invalidates the checkpoint."""
    if function is None:
        return None
    return (
        getattr(function, "digest", None)
        or hashlib.sha256(cloudpickle.dumps(function)).hexdigest()
    )


class Job:
    """Context manager for a single job run. Waits for all side outputs to be written on exit.

    If no output directory is given, a new one is allocated in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str | None = None):
        self.spark = spark
        self.source = source
        self.output = os.fspath(output).rstrip("/") if output else fresh_folder(spark)
        self._inputs: list[tuple[str, bool]] = []
        self._signature = cache(partial(files.signature, spark))
        self._steps: list[str] = []
        self._writers = ThreadPoolExecutor(SIDE_OUTPUT_WRITERS)
        self._pending: list[Future] = []

    def __enter__(self) -> Self:
        log.info("writing to %s", self.output)
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._writers.shutdown(cancel_futures=error is not None)
        if error is None:
            for future in self._pending:
                future.result()

    def path(self, *parts: str) -> str:
        """Build a path under the output directory."""
        return "/".join([self.output, *parts])

    def read(self, table: TableSchema) -> DataFrame:
        """Read an input table, validate it against its declared schema and quarantine malformed lines."""
        paths = resolve_table_paths(self.spark, self.source, table)
        self._inputs += [
            (path, reads_hidden_files(self.spark, table, path)) for path in paths
        ]
        parsed_df, malformed_df = read_table(self.spark, table, *paths)
        if malformed_df is not None:
            self.set_aside(f"{table.name}_lines", malformed_df)
        return parsed_df

    def meanwhile(self, action: Callable[[], Any]) -> Future:
        """Run an action asynchronously on a background thread."""
        future = self._writers.submit(inheritable_thread_target(self.spark)(action))
        self._pending.append(future)
        return future

    def write(self, df: DataFrame, *parts: str) -> None:
        """Asynchronously write or overwrite a Parquet table under the output directory."""
        self.meanwhile(lambda: files.write_table(df, self.path(*parts)))

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Quarantine invalid rows, each with its `reason`, in `rejected/<name>`."""
        self.write(rejected_df, "rejected", name)

    def report(self, name: str, df: DataFrame) -> None:
        """Write run diagnostics to `reports/<name>`."""
        self.write(df, "reports", name)

    def save_model(self, name: str, model: Any) -> str:
        """Save a fitted model and return its directory."""
        save_model(self.spark, model, self.path("models", name))
        return self.path("models", name)

    def ensure(self, folder: str, write: Callable[[], Any], **settings: Any) -> None:
        """Call `write` unless `folder` is complete and was built from the same inputs, steps and settings."""
        inputs = [
            f"{path}@{self._signature(path, include_hidden)}"
            for path, include_hidden in self._inputs
        ]
        self._steps.append(
            repr((folder.removeprefix(self.output), inputs, sorted(settings.items())))
        )
        lineage_hash = hashlib.sha256("".join(self._steps).encode()).hexdigest()
        marker_path = f"{folder}.complete"
        if (
            files.read_text(self.spark, marker_path)
            == f"{lineage_hash} {files.fingerprint_path(self.spark, folder)}"
        ):
            log.info("reusing %s", folder)
            return
        log.info("building %s", folder)
        write()
        files.write_text(
            self.spark,
            marker_path,
            f"{lineage_hash} {files.fingerprint_path(self.spark, folder)}",
        )

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        by: Sequence[str] = (),
        **settings: Any,
    ) -> DataFrame:
        """Checkpoint and return the result of `build`, partitioned by `by`. Reuse a valid checkpoint on restart."""
        stage_dir = self.path("stages", name)

        def write_checkpoint() -> None:
            df = build()
            files.write_table(df, stage_dir, by=by)
            files.write_text(self.spark, f"{stage_dir}/{SCHEMA_FILE}", df.schema.json())

        self.ensure(stage_dir, write_checkpoint, **settings)
        schema = StructType.fromJson(
            json.loads(files.read_text(self.spark, f"{stage_dir}/{SCHEMA_FILE}"))
        )
        return (
            self.spark.read.schema(schema)
            .parquet(stage_dir)
            .selectExpr(*map(sql.quoted, schema.names))
        )

    def fitted(self, name: str, fit: Callable[[], Any], **settings: Any) -> Any:
        """Checkpoint and return the model produced by `fit`. Reuse a valid checkpoint on restart."""
        model_dir = self.path("models", name)
        self.ensure(model_dir, lambda: self.save_model(name, fit()), **settings)
        return load_model(self.spark, model_dir)
