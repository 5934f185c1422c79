"""Read and write zipped CSV files. Spark has no zip codec, so tasks handle compression and extraction directly."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, struct, to_csv

from foldwise.functions import sql
from foldwise.operators.batches import get_max_tasks
from foldwise.operators.parcels import Rows, flat_map_rows
from foldwise.runtime import materialize
from foldwise.sources import files
from foldwise.sources.delimited import (
    RAW_LINE,
    check_header,
    format_csv_columns,
    parse_fields,
)
from foldwise.sources.schemas import TableSchema
from foldwise.sources.text import FILE_COLUMN, extract_partition_value

ROWS_PER_ARCHIVE = 500_000
# Target uncompressed size of an input split. A single archive member is not splittable.
PORTION_BYTES = 32 << 20
MAC_METADATA = re.compile(r"(^|/)(__MACOSX/|\._[^/]*$|\.DS_Store$)")


def _build_archive(member_name: str, lines: Iterable[str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        archive.writestr(member_name, "\n".join(lines) + "\n")
    return buffer.getvalue()


def write_zipped_csv(
    df: DataFrame,
    order: str,
    path: str,
    decimals: int = 3,
    folder_by: str | None = None,
) -> None:
    """Write or overwrite a directory of zip archives, each containing one CSV file with a header.

    Rows are sorted ascending by `order` across archives in file name order. If set, `folder_by` partitions the
    output into one subdirectory per value. Spark writes a JSON manifest of the archives, followed by `_SUCCESS`.
    """
    root = files.qualify_path(df.sparkSession, path)
    data_df = df.drop(folder_by) if folder_by else df
    header = ",".join(data_df.columns)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_dir = files.TaskDirectory(root)
        partition_id = TaskContext.get().partitionId()
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for folder, folder_rows in groupby(rows, key=itemgetter(0)):
            for archive_idx, lines in enumerate(
                batched(map(itemgetter(1), folder_rows), ROWS_PER_ARCHIVE)
            ):
                stem = f"part-{partition_id:06d}-{archive_idx:04d}"
                output_dir.write(
                    f"{folder}{stem}.zip",
                    _build_archive(f"{stem}.csv", [header, *lines]),
                )
                yield pa.record_batch(
                    {"archive": [f"{folder}{stem}.zip"], "n_rows": [len(lines)]}
                )

    folder_expr = (
        f"concat('{folder_by}=', url_encode(string(`{folder_by}`)), '/')"
        if folder_by
        else "''"
    )
    csv_line = to_csv(struct(*format_csv_columns(data_df, decimals)), {"escape": '"'})
    sorted_df = df.orderBy(*filter(None, [folder_by, order])).select(
        expr(folder_expr).alias("folder"), csv_line.alias("line")
    )
    files.write_table(
        sorted_df.mapInArrow(write_partition, "archive string, n_rows bigint"),
        path,
        "json",
    )


def _read_text_fields(
    stream: io.BufferedIOBase, table: TableSchema, optional_cols: list[str], where: str
) -> Iterator[dict]:
    """Blocks of one CSV file's columns as text, each followed by the lines with a wrong number of fields."""
    header = next(csv.reader([stream.readline().decode("utf-8-sig")]), [])
    column_names = check_header(header, table, optional_cols, where)
    malformed_lines = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        malformed_lines.append(row.text)
        return "skip"

    if stream.peek(1):
        read_options = arrow_csv.ReadOptions(
            column_names=column_names, use_threads=False
        )
        convert_options = arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string())
        )
        for block in arrow_csv.open_csv(
            stream,
            read_options,
            arrow_csv.ParseOptions(invalid_row_handler=handle_invalid_row),
            convert_options,
        ):
            yield dict(zip(column_names, block.columns, strict=True))
            yield {
                RAW_LINE: pa.array(
                    [malformed_lines.pop() for _ in range(len(malformed_lines))],
                    pa.string(),
                )
            }
    yield {RAW_LINE: pa.array(malformed_lines, pa.string())}


def _list_data_members(
    archive: zipfile.ZipFile, file_name: str
) -> list[zipfile.ZipInfo]:
    """List the files in an archive, excluding macOS metadata."""
    members = [
        entry
        for entry in archive.infolist()
        if not (entry.is_dir() or MAC_METADATA.search(entry.filename))
    ]
    if not members:
        raise ValueError(f"{file_name} holds no CSV file")
    return members


def _split_archive(archive: dict) -> Rows:
    """Group an archive's members into input splits of about PORTION_BYTES, reading only its central directory."""
    with files.TaskDirectory(archive["folder"]).open(
        archive["file_name"]
    ) as stream, zipfile.ZipFile(stream) as zip_file:
        sizes = [
            entry.file_size
            for entry in _list_data_members(zip_file, archive["file_name"])
        ]
    offsets = list(accumulate(sizes, initial=0))
    for _, member_indices in groupby(
        range(len(sizes)), lambda member_idx: offsets[member_idx] // PORTION_BYTES
    ):
        yield {**archive, "members": list(member_indices)}


def _plan_archive_splits(spark: SparkSession, path: str) -> DataFrame:
    """Return (folder, file_name, members) splits for archives at or below a path or glob, distributed across tasks."""
    if not (matches := files.expand_glob(spark, path)):
        raise FileNotFoundError(f"{path} does not exist")
    files_df = files.build_file_listing(spark, *matches, recursive=True)
    archives_df = files_df.filter(
        col("file_name").endswith(".zip")
        & ~col("file_name").rlike(MAC_METADATA.pattern)
    )
    schema = "folder string, file_name string, members array<int>"
    splits_df = materialize(
        flat_map_rows(_repartition_round_robin(archives_df), _split_archive, schema)
    )
    return _repartition_round_robin(splits_df)


def _repartition_round_robin(df: DataFrame) -> DataFrame:
    """Range-partition rows that are expensive to process, aiming for one row per task up to the task limit."""
    n_partitions = min(max(df.count(), 1), get_max_tasks(df.sparkSession))
    return df.repartitionByRange(n_partitions, *df.columns)


def read_zipped_csv(
    spark: SparkSession, table: TableSchema, *paths: str, folder_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read all `.zip` archives at or below the paths. Returns the parsed rows and the malformed lines.

    Headers must match the schema, except that `folder_by` may come from the partition directory name, falling
    back to the path's 1-based index. Members are streamed, and multiple tasks can read one archive in parallel.
    """
    optional_cols = [folder_by] if folder_by else []
    column_names = [*table.columns, RAW_LINE]

    def read_split(folder: str, file_name: str, members: list[int]) -> Iterator[dict]:
        with files.TaskDirectory(folder).open(file_name) as stream, zipfile.ZipFile(
            stream
        ) as archive:
            entries = _list_data_members(archive, file_name)
            for entry in (entries[member_idx] for member_idx in members):
                with archive.open(entry) as member:
                    yield from _read_text_fields(
                        member,
                        table,
                        optional_cols,
                        f"{folder}/{file_name}/{entry.filename}",
                    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            archive_path = f"{split['folder']}/{split['file_name']}"
            for block in read_split(**split):
                nulls = pa.nulls(len(next(iter(block.values()))), pa.string())
                yield pa.record_batch(
                    {
                        **{name: block.get(name, nulls) for name in column_names},
                        FILE_COLUMN: pa.repeat(archive_path, len(nulls)),
                    }
                )

    def read_raw_fields(path: str, path_no: int) -> DataFrame:
        partition_exprs = {
            name: coalesce(
                name, extract_partition_value(col(FILE_COLUMN), name), lit(str(path_no))
            )
            for name in optional_cols
        }
        return (
            _plan_archive_splits(spark, path)
            .mapInArrow(read_partition, schema)
            .withColumns(partition_exprs)
        )

    schema = ", ".join(
        f"{sql.quoted(name)} string" for name in (*column_names, FILE_COLUMN)
    )
    raw_df = reduce(
        DataFrame.union,
        [read_raw_fields(path, path_no) for path_no, path in enumerate(paths, 1)],
    )
    return parse_fields(
        raw_df, table, [name for name in table.columns if name != folder_by]
    )
