"""Test helpers for building, reading and comparing small tables."""

import time
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame, *order_by: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order_by)).reset_index(drop=True)


def to_spark(spark, pdf: pd.DataFrame, n_partitions: int = 3) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(n_partitions)


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def load(folder: Path, name: str) -> pd.DataFrame:
    """Read an input table, replacing missing and non-finite floats with NaN."""
    pdf = pd.read_parquet(folder / f"{name}.parquet")
    floats_pdf = pdf.select_dtypes("float")
    return pdf.assign(**floats_pdf.where(np.isfinite(floats_pdf)))


def read_text_lines(folder: Path) -> list[str]:
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(query: str, folder: Path) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_cols = [
        field.name
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            rtol = (
                max(tolerance, 2e-7) if actual_col.type == pa.float32() else tolerance
            )
            np.testing.assert_allclose(
                *(v.to_numpy(False) for v in (actual_col, expected_col)),
                rtol,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


@contextmanager
def dropping_its_shuffle_files(spark):
    """Assert that shuffle files created inside the block are cleaned up shortly after it exits."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
