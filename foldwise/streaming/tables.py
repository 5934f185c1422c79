"""Streaming file sources, and Parquet sink tables with exactly-once appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.operators.ordering import top_n_per_group
from foldwise.plans.job import Job, resolve_table_paths
from foldwise.runtime import create_local_df
from foldwise.sources import files
from foldwise.sources.delimited import NON_FINITE_OPTIONS
from foldwise.sources.schemas import TableSchema
from foldwise.sources.tables import enforce_schema

BATCH_COLUMN = "_batch"
# Number of batches compacted into one run, and of runs compacted into a run at the next level.
FAN_IN = 32
# Stores a lower bound on the number of committed batches, so readers do not have to list every directory.
PROGRESS_FILE = "_batches"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# By default Spark ignores a file that is a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


def _read_file_stream(
    spark: SparkSession, path: str, table: TableSchema, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    first_file = files.find_first_data_file(spark, path)
    # A file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    source_path = (
        f"{path[:-1]}[{path[-1]}]" if path.endswith(f"/{first_file}") else path
    )
    if ".csv" in (first_file or path):
        return reader.csv(
            source_path,
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            **NON_FINITE_OPTIONS,
        )
    if first_file:
        enforce_schema(spark.read.parquet(path), table)
    return reader.parquet(source_path)


def arrivals(job: Job, table: TableSchema, files_per_batch: int | None) -> DataFrame:
    """Read an input table's Parquet or CSV files as a stream with the table's declared schema."""
    paths = resolve_table_paths(job.spark, job.source, table)
    return reduce(
        DataFrame.union,
        [_read_file_stream(job.spark, path, table, files_per_batch) for path in paths],
    )


def process_available_batches(
    job: Job,
    stream_df: DataFrame,
    mode: str,
    batch_handler: Callable[[DataFrame, int], None],
    state_on_disk: bool = False,
    name: str = "progress",
) -> None:
    """Pass all data that has arrived since the job's last run to `batch_handler` in micro-batches, then stop.

    The checkpoint is stored under `name` in the job's output. After a failure, the last batch is replayed with the
    same batch ID, so `batch_handler` must be idempotent. With `state_on_disk`, state is stored in RocksDB instead of
    on the executor heap, unless the session already configures a state store provider.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", job.path(name)
    )
    should_set_provider = (
        state_on_disk and job.spark.conf.get(STATE_STORE_SETTING, None) is None
    )
    if should_set_provider:
        job.spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER)
    try:
        query = writer.foreachBatch(batch_handler).trigger(availableNow=True).start()
    finally:
        if should_set_provider:
            job.spark.conf.unset(STATE_STORE_SETTING)
    query.awaitTermination()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table written one batch at a time, in order. With `keys`, rows are upserted instead of appended.

    A batch is committed once its directory is complete, and is never written twice. Batches are compacted into
    progressively larger runs, so read and write amplification both grow logarithmically with the number of batches.
    Compacted directories are deleted if this instance wrote them; otherwise they remain but are never read again.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str] = ()
    _made: files.OutputTableManager = field(default_factory=files.OutputTableManager)

    def _path(self, batch_ids: range) -> str:
        return f"{self.folder}/batch-{batch_ids[0]}" + f"-to-{batch_ids[-1]}" * (
            len(batch_ids) > 1
        )

    def _is_complete(self, batch_ids: range) -> bool:
        return files.exists(self.spark, f"{self._path(batch_ids)}/_SUCCESS")

    def _stored(self, batch_ids: range) -> list[range]:
        """Return the committed runs that cover `batch_ids`: the whole range if compacted, otherwise its sub-runs."""
        if len(batch_ids) == 1 or self._is_complete(batch_ids):
            return [batch_ids]
        run_size = 1
        while run_size * FAN_IN < len(batch_ids):
            run_size *= FAN_IN
        return [
            run
            for i in range(0, len(batch_ids), run_size)
            for run in self._stored(batch_ids[i : i + run_size])
        ]

    def _merged(self, runs: Sequence[range]) -> DataFrame:
        schema = StructType(
            [*self.schema, *StructType.fromDDL(f"{BATCH_COLUMN} bigint")]
        )
        if not runs:
            return create_local_df(self.spark, schema, [])
        df = self.spark.read.schema(schema).parquet(*map(self._path, runs))
        if not self.keys or len(runs) < 2:
            return df
        with_age_df = df.selectExpr("*", f"-{BATCH_COLUMN} AS _age")
        return top_n_per_group(with_age_df, self.keys, ["_age"], 1, "_rank").select(
            *schema.names
        )

    def _store(self, rows: DataFrame, batch_ids: range) -> None:
        self._made.write(rows, self._path(batch_ids))

    def n_batches(self) -> int:
        """Return the number of committed batches, which is also the next batch ID."""
        count = int(files.read_text(self.spark, f"{self.folder}/{PROGRESS_FILE}") or 0)
        if not count:
            markers = files.expand_glob(self.spark, f"{self.folder}/batch-*/_SUCCESS")
            return max(
                (int(marker.split("/")[-2].split("-")[-1]) + 1 for marker in markers),
                default=0,
            )
        while self._is_complete(range(count, count + 1)):
            count += 1
        return count

    def read(self, since: int = 0) -> DataFrame:
        """Read the table as of the last committed batch, keeping only rows written by batch `since` or later."""
        count = self.n_batches()
        runs = [
            run
            for run in (self._stored(range(count)) if count else ())
            if run.stop > since
        ]
        return (
            self._merged(runs)
            .filter(f"{BATCH_COLUMN} >= {since}")
            .select(*self.schema.names)
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append or upsert one batch unless it is already committed, then compact any runs that it completes."""
        if batch_id < self.n_batches():
            # A replayed batch must still be evaluated, because that is what advances the streaming state.
            rows.write.format("noop").mode("append").save()
        else:
            self._store(
                rows.selectExpr(*self.schema.names, f"{batch_id}L AS {BATCH_COLUMN}"),
                range(batch_id, batch_id + 1),
            )
        files.write_text(
            self.spark, f"{self.folder}/{PROGRESS_FILE}", str(self.n_batches())
        )
        run_size = FAN_IN
        while (batch_id + 1) % run_size == 0:
            run = range(batch_id + 1 - run_size, batch_id + 1)
            if (sub_runs := self._stored(run)) != [run]:
                self._store(self._merged(sub_runs), run)
                self._made.remove(self.spark, map(self._path, sub_runs))
            run_size *= FAN_IN
