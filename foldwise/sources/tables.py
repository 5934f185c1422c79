"""Read input tables against their declared schemas, detecting the storage format automatically."""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.operators.columns import require_columns
from foldwise.sources import files
from foldwise.sources.archives import read_zipped_csv
from foldwise.sources.delimited import read_csv, read_item_vectors
from foldwise.sources.file_lists import read_files
from foldwise.sources.schemas import (
    CLASS_COLUMNS,
    NETWORKS,
    PATIENT_FORECASTS,
    PHOTO_CLASSES,
    PHOTO_FILES,
    TRIPLET_LINES,
    TableSchema,
)
from foldwise.sources.text import read_lines

# A directory of archives may also contain a JSON manifest.
ARCHIVE_SUFFIXES = (".zip", ".json")
# Compatible source types that may be cast to each declared type.
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
ACCEPTED_TYPES = {
    "int": INTEGER_TYPES,
    "bigint": INTEGER_TYPES,
    "double": (*INTEGER_TYPES, "float"),
    "timestamp": ("date", "timestamp_ntz"),
    "timestamp_ntz": ("date", "timestamp"),
    "array<float>": ("array<double>",),
    "array<double>": ("array<float>",),
}


def enforce_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Select and cast the declared columns in schema order. Raise on missing columns or incompatible types."""
    require_columns(df, list(table.columns), table.name)
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    for name, dtype in table.columns.items():
        if actual_types[name.lower()] not in (
            dtype,
            "void",
            *ACCEPTED_TYPES.get(dtype, ()),
        ):
            raise ValueError(
                f"column {name} of {table.name} is {actual_types[name.lower()]}, but must be {dtype}"
            )
    if df.dtypes == list(table.columns.items()):
        return df
    return df.selectExpr(
        *[
            f"cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        ]
    )


def _read_class_vectors(
    spark: SparkSession, path: str, default_network: str
) -> DataFrame:
    vectors_df = read_item_vectors(
        spark, path, "photo_id", "probs", CLASS_COLUMNS, ["network"]
    )
    return vectors_df.fillna({"network": default_network})


def _get_sample_file_name(spark: SparkSession, path: str) -> str:
    """Return a file name whose extension identifies the format of the data at `path`."""
    return (
        path
        if path.endswith((".parquet", ".csv", ".zip"))
        else files.find_first_data_file(spark, path) or ""
    )


def is_photo_folder(spark: SparkSession, table: TableSchema, path: str) -> bool:
    """Return whether `path` contains raw photo files rather than a Parquet table of them."""
    return table is PHOTO_FILES and not _get_sample_file_name(spark, path).endswith(
        ".parquet"
    )


def reads_hidden_files(spark: SparkSession, table: TableSchema, path: str) -> bool:
    """Return whether the table includes files whose names start with a dot or an underscore."""
    return is_photo_folder(spark, table, path) or _get_sample_file_name(
        spark, path
    ).endswith(ARCHIVE_SUFFIXES)


def read_table(
    spark: SparkSession, table: TableSchema, *paths: str
) -> tuple[DataFrame, DataFrame | None]:
    """Read a table from files or directories of a single format. Return valid rows and any rejected lines.

    All tables support Parquet, and flat tables support CSV and zipped CSV. Triplets may also be plain
    text, photos a directory of raw files, and class probabilities wide CSV with one partition
    directory or one path per network.
    """
    sample_name = _get_sample_file_name(spark, paths[0])
    if sample_name.endswith(".parquet"):
        return (
            reduce(
                DataFrame.union,
                [enforce_schema(spark.read.parquet(path), table) for path in paths],
            ),
            None,
        )
    if table is PHOTO_FILES:
        return read_files(spark, *paths), None
    if table is PHOTO_CLASSES:
        network_dfs = [
            _read_class_vectors(spark, path, network)
            for path, network in zip(paths, cycle(NETWORKS))
        ]
        return enforce_schema(reduce(DataFrame.union, network_dfs), table), None
    if table is TRIPLET_LINES and ".csv" not in sample_name:
        lines_df = read_lines(spark, *paths)
        rejected_df = lines_df.filter("split IS NULL").select(
            "line", lit("the file belongs to no split").alias("reason")
        )
        return lines_df.filter("split IS NOT NULL"), rejected_df
    if sample_name.endswith(ARCHIVE_SUFFIXES):
        return read_zipped_csv(
            spark,
            table,
            *paths,
            folder_by="submission_id" if table is PATIENT_FORECASTS else None,
        )
    return read_csv(spark, table, *paths)
