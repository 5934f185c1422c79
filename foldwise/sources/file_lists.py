"""A batch and streaming Spark data source that reads whole files of any name or size.

Spark's built-in file sources hold a directory's full listing on the driver, and skip empty files and names starting
with a dot or an underscore. This source reads a manifest of numbered arrivals, each a Parquet table of file names.
An input partition is one part file of such a table (a file list), and a stream's offset is an arrival count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from foldwise.functions.arrow import batch_by_size
from foldwise.runtime import fresh_folder, materialize, parallelism
from foldwise.sources import files

# Files per partition: the minimum that justifies a task, and the maximum average.
FILES_PER_LIST = (64, 10_000)
LIST_SCHEMA = "folder string, file_name string"
CONTENT_SCHEMA = pa.schema(
    {"folder": pa.string(), "file_name": pa.string(), "content": pa.binary()}
)
COUNT_FILE = "_arrivals"


def _get_arrival_path(manifest_path: str, index: int) -> str:
    return f"{manifest_path}/arrival={index}"


@dataclass
class _FileLists:
    """Base reader for the first `arrivals` arrivals in the manifest at the path `ledger`."""

    ledger: str
    arrivals: int

    def lists(self, start: int, stop: int) -> list[InputPartition]:
        folders = (
            _get_arrival_path(self.ledger, index) for index in range(start, stop)
        )
        entries = (
            (folder, name)
            for folder in folders
            for name in sorted(files.TaskDirectory(folder).names())
        )
        return [
            InputPartition(entry) for entry in entries if entry[1].startswith("part-")
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        """Yield record batches of the partition's files and their content, which is null for empty files."""
        if partition is None:
            return
        get_directory, (folder, name) = cache(files.TaskDirectory), partition.value
        entries = parquet.read_table(
            pa.BufferReader(get_directory(folder).read(name))
        ).to_pylist()
        rows = (
            {
                **entry,
                "content": get_directory(entry["folder"]).read(entry["file_name"])
                or None,
            }
            for entry in entries
        )
        for batch in batch_by_size(rows, lambda row: len(row["content"] or b"")):
            yield pa.RecordBatch.from_pylist(batch, CONTENT_SCHEMA)


class _BatchReader(_FileLists, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.lists(0, self.arrivals)


class _FileListStreamReader(_FileLists, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"arrivals": 0}

    def latestOffset(self) -> dict:
        return {"arrivals": self.arrivals}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.lists(start["arrivals"], end["arrivals"])


class FileListDataSource(DataSource):
    """Source of (folder, file_name, content) rows. Options: the manifest `path` and number of `arrivals` to read."""

    @classmethod
    def name(cls) -> str:
        return "listed_files"

    def schema(self) -> str:
        return f"{LIST_SCHEMA}, content binary"

    def reader(self, schema: object) -> DataSourceReader:
        return _BatchReader(self.options["path"], int(self.options["arrivals"]))

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _FileListStreamReader(
            self.options["path"], int(self.options["arrivals"])
        )


@dataclass(frozen=True)
class FileManifest:
    """Append-only manifest of discovered files. An arrival is committed once fully written, and is then immutable."""

    spark: SparkSession
    folder: str

    def n_arrivals(self) -> int:
        """Return the number of committed arrivals. COUNT_FILE stores a lower bound to avoid a directory listing."""
        count = int(files.read_text(self.spark, f"{self.folder}/{COUNT_FILE}") or 0)
        while files.exists(
            self.spark, f"{_get_arrival_path(self.folder, count)}/_SUCCESS"
        ):
            count += 1
        return count

    def enter(self, listing_df: DataFrame) -> None:
        """Append rows of a `files.build_file_listing` result with unseen file names, if any, as one arrival."""
        count = self.n_arrivals()
        new_df = listing_df.select("folder", "file_name")
        if count:
            existing_df = self.spark.read.schema(f"{LIST_SCHEMA}, arrival int").parquet(
                self.folder
            )
            new_df = new_df.join(
                existing_df.filter(f"arrival < {count}"), "file_name", "left_anti"
            )
        new_df = materialize(new_df)
        if n_files := new_df.count():
            min_partitions, max_partitions = (
                math.ceil(n_files / size) for size in reversed(FILES_PER_LIST)
            )
            partitioned_df = new_df.repartition(
                max(min_partitions, min(max_partitions, parallelism(self.spark))),
                "file_name",
            )
            files.write_table(partitioned_df, _get_arrival_path(self.folder, count))
            files.write_text(self.spark, f"{self.folder}/{COUNT_FILE}", str(count + 1))

    def _options(self, n_arrivals: int) -> dict:
        self.spark.dataSource.register(FileListDataSource)
        return {
            "format": FileListDataSource.name(),
            "path": files.qualify_path(self.spark, self.folder),
            "arrivals": n_arrivals,
        }

    def read(self) -> DataFrame:
        """Read all files in the manifest as (folder, file_name, content)."""
        return self.spark.read.load(**self._options(self.n_arrivals()))

    def stream(self, n_arrivals: int) -> DataFrame:
        """Stream the files of the first `n_arrivals` arrivals. A query receives only those it has not processed."""
        return self.spark.readStream.load(**self._options(n_arrivals))


def read_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Read all files in `folders`, non-recursively, as (folder, file_name, content). Empty files have null content."""
    manifest = FileManifest(spark, fresh_folder(spark))
    manifest.enter(files.build_file_listing(spark, *folders))
    return manifest.read()
