"""File and output directory utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import Any, NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from foldwise.runtime import fresh_folder, create_local_df

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
NAMES_PER_PAGE = 100_000
LISTING_SCHEMA = "folder string, file_name string, length bigint, modified bigint"


class FileEntry(NamedTuple):
    """File metadata: fully qualified directory, name, size and modification time (units vary by file system)."""

    folder: str
    file_name: str
    length: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def _iter_local_files(path: str, recursive: bool) -> Iterator[FileEntry]:
    if not os.path.isdir(path):
        status = os.stat(path)
        yield FileEntry(
            f"file:{os.path.dirname(path)}",
            os.path.basename(path),
            status.st_size,
            status.st_mtime_ns,
        )
        return
    with os.scandir(path) as entries:
        for entry in entries:
            if entry.is_file() or (recursive and entry.is_dir()):
                yield from _iter_local_files(entry.path, recursive)


def _iter_remote_files(
    spark: SparkSession, path: str, recursive: bool
) -> Iterator[FileEntry]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.listFiles(hadoop_path, recursive)
    while statuses.hasNext():
        status = statuses.next()
        yield FileEntry(
            *status.getPath().toString().rsplit("/", 1),
            status.getLen(),
            status.getModificationTime(),
        )


def iter_files(
    spark: SparkSession, path: str, recursive: bool = True
) -> Iterator[FileEntry]:
    """Lazily iterate over the files at or under `path`, including hidden files."""
    uri = qualify_path(spark, path)
    # Bypass Hadoop for local directories, as it would load the entire listing into memory.
    is_local = uri.startswith("file:")
    return (
        _iter_local_files(uri.removeprefix("file:"), recursive)
        if is_local
        else _iter_remote_files(spark, uri, recursive)
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first file name at or under `path`, skipping hidden and marker files unless they are ZIP archives."""
    names = (entry.file_name for entry in iter_files(spark, path))
    return next(
        (
            name
            for name in names
            if name.endswith(".zip") or not name.startswith(("_", "."))
        ),
        None,
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory in shared storage and delete it recursively on exit."""
    folder = qualify_path(spark, fresh_folder(spark))
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when `path` is replaced or its files are added, removed or resized."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return "absent"
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def get_total_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the given files in bytes."""
    return sum(
        fs.getFileStatus(hadoop_path).getLen()
        for fs, hadoop_path in (_resolve_hadoop_path(spark, p) for p in paths)
    )


def build_file_listing(
    spark: SparkSession, *paths: str, recursive: bool = False
) -> DataFrame:
    """Materialize the `FileEntry` rows from `iter_files`, holding at most NAMES_PER_PAGE in memory at a time.

    Unlike Spark's scans, this includes empty files and names that start with a dot or an underscore.
    """
    entries = (entry for path in paths for entry in iter_files(spark, path, recursive))
    folder = fresh_folder(spark)
    for page in batched(entries, NAMES_PER_PAGE):
        create_local_df(spark, LISTING_SCHEMA, page).coalesce(1).write.parquet(
            folder, "append"
        )
    is_empty = not exists(spark, folder)
    return (
        create_local_df(spark, LISTING_SCHEMA, [])
        if is_empty
        else spark.read.schema(LISTING_SCHEMA).parquet(folder)
    )


def signature(spark: SparkSession, path: str, with_hidden: bool = False) -> str:
    """Hash the path, size and modification time of each file in a directory. For a file, use `fingerprint_path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return fingerprint_path(spark, path)
    if with_hidden:
        listing_df = build_file_listing(spark, path, recursive=True)
    else:
        listing_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )
    return listing_df.selectExpr(
        "concat_ws(':', count(*), bit_xor(xxhash64(*)))"
    ).collect()[0][0]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or fails the file system's checksum verification."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return None
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a table partitioned on the `by` columns, overwriting the output of any previous run.

    Raises FileExistsError if `path` contains other data, so a mistyped path cannot cause data loss.
    """
    spark = df.sparkSession
    if exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        existing_file = find_first_data_file(spark, path)
        if existing_file and not existing_file.startswith("part-"):
            raise FileExistsError(
                f"{path} holds {existing_file}, which is not the output of an earlier run"
            )
    df.write.options(**options, partitionOverwriteMode="static").save(
        path, file_format, "overwrite", list(by)
    )


class OutputTableManager:
    """Writes tables and tracks the directories it creates, so that cleanup deletes only those."""

    def __init__(self) -> None:
        self._created: set[str] = set()

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` with `write_table`, tracking `path` if it is newly created."""
        is_new = not exists(df.sparkSession, path)
        write_table(df, path)
        if is_new:
            self._created.add(path)

    def remove(self, spark: SparkSession, paths: Iterable[str]) -> None:
        """Delete the given paths that `write` created, ignoring the rest."""
        for path in self._created.intersection(paths):
            self._created.remove(path)
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


class TaskDirectory:
    """Directory access from within a task, for files Spark cannot read or write. Takes a URI from `qualify_path`."""

    def __init__(self, uri: str):
        scheme, rest = uri.split(":", 1)
        if scheme == "file":
            self._system = arrow_fs.LocalFileSystem()
            self._root = rest
        else:
            self._system, self._root = arrow_fs.FileSystem.from_uri(
                f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            )

    def names(self) -> list[str]:
        """List all entry names. Only suitable for small directories."""
        return [
            entry.base_name
            for entry in self._system.get_file_info(arrow_fs.FileSelector(self._root))
        ]

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._system.open_input_file(posixpath.join(self._root, name))

    def read(self, name: str) -> bytes:
        """Return the contents of a file."""
        with self.open(name) as stream:
            return stream.read()

    def write(self, name: str, content: bytes) -> None:
        """Write to a hidden temporary file, then rename it, so a failed or retried task leaves no partial output."""
        target_path = posixpath.join(self._root, name)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.draft"
        )
        self._system.create_dir(posixpath.dirname(target_path))
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._system.move(temp_path, target_path)
