import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from foldwise.operators.series import summarize_entities
from foldwise.plans.job import Job
from foldwise.plans.patient_features_sql import PATIENT_SUMMARY_FEATURES
from foldwise.runtime import create_local_df
from foldwise.sources.schemas import RIDGE_FEATURES
from foldwise.streaming import final_state_sql, monitors, scoring, series, tables
from foldwise.streaming.series import process_available_summaries
from tests import brute_force
from tests.helpers import assert_same_table, load, run_sql, to_pandas, to_spark


@pytest.fixture
def in_instalments(spark, restored, tmp_path, monkeypatch):
    """Run a streaming job on one file, add two more, inject a failure after a batch write, then restart it."""

    def run_with_restart(job, table, part_files=None):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source = {path.stem: path for path in restored.iterdir()} | {table: input_dir}
        first_file, *remaining_files = part_files or sorted(
            (restored / f"{table}.parquet").iterdir()
        )
        shutil.copy(first_file, input_dir)
        job(spark, source, tmp_path / "out")
        for part_file in remaining_files:
            shutil.copy(part_file, input_dir)

        original_write = tables.BatchTable.write

        def write_then_fail(self, df, batch_id):
            original_write(self, df, batch_id)
            raise ConnectionError("lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(tables.BatchTable, "write", write_then_fail)
            job(spark, source, tmp_path / "out", files_per_batch=1)
        return job(spark, source, tmp_path / "out", files_per_batch=1)

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            monitors.stream_patient_summary,
            "patient_hours",
            final_state_sql.PATIENT_SUMMARY,
        ),
        (
            monitors.stream_patient_features,
            "patient_hours",
            final_state_sql.PATIENT_FEATURES,
        ),
        (
            monitors.stream_forecast_monitor,
            "patient_forecasts",
            final_state_sql.FORECAST_MONITOR,
        ),
        (
            scoring.stream_triplet_verdicts,
            "triplet_lines",
            final_state_sql.TRIPLET_VERDICTS,
        ),
    ],
    ids=["patients", "features", "forecasts", "triplets"],
)
def test_final_state_matches_reference_sql(
    in_instalments, restored, tmp_path, job, table, statement
):
    assert_same_table(
        in_instalments(job, table).toArrow(), run_sql(statement, restored)
    )
    uses_rocksdb = {
        tables.ROCKSDB_STATE_STORE_PROVIDER in path.read_text()
        for path in tmp_path.glob("out/*progress/offsets/0")
    }
    assert uses_rocksdb == {
        job in (monitors.stream_patient_features, monitors.stream_forecast_monitor)
    }


def test_streaming_refit_weights_match_batch_fit(in_instalments, restored):
    actual = to_pandas(
        in_instalments(monitors.stream_ridge_refit, "ridge_samples"),
        "alpha_no",
        "term_no",
    )
    samples = load(restored, "ridge_samples").dropna()
    assert len(actual) == 70 and set(actual.n_rows) == {len(samples)}
    for alpha, model in actual.groupby("alpha"):
        weights, intercept = brute_force.ridge(
            samples[list(RIDGE_FEATURES)].to_numpy(), samples.y.to_numpy(), alpha, True
        )
        np.testing.assert_allclose(model.weight, [intercept, *weights], rtol=1e-8)


def test_summaries_include_late_rows_and_update_only_affected_entities(spark, tmp_path):
    rng = np.random.default_rng(0)
    value_cols = ["a", "b", "c"]
    trend_cols = ["b", "c"]
    readings = pd.DataFrame(rng.normal(size=(900, 3)), columns=value_cols).mask(
        rng.random((900, 3)) < [0.5, 0.4, 0.95]
    )
    ids = np.where(np.arange(900) % 3, rng.integers(1, 200, 900), 0)
    readings = readings.assign(
        id=ids, hour=rng.integers(-2, 4, 900), line=rng.permutation(900) - 50
    )
    (tmp_path / "inbox").mkdir()
    schema = "a double, b double, c double, id bigint, hour bigint, line bigint"
    batches = []
    for index, part in enumerate((readings[:897], readings[897:])):
        part.to_parquet(tmp_path / "inbox" / f"{index}.parquet", index=False)
        with Job(spark, {}, tmp_path / "out") as job:
            stream_df = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
            columns = ["id"], ["hour", "line"], value_cols, trend_cols
            process_available_summaries(
                job,
                stream_df,
                *columns,
                lambda df, _: batches.append(df.toPandas()),
                span=256,
            )

    assert set(batches[1].id) == set(readings.id[897:]) and 0 in set(batches[1].id)
    n_segments = readings[:897].groupby(["id", "hour", readings.line // 256]).ngroups
    assert len(pd.read_parquet(tmp_path / "out" / "segments")) == n_segments + 3
    actual = (
        pd.concat(batches)
        .drop_duplicates("id", keep="last")
        .sort_values("id", ignore_index=True)
    )
    expected_df = summarize_entities(
        to_spark(spark, readings),
        ["id"],
        ["hour", "line"],
        value_cols,
        trend_cols,
        fill=True,
    )
    pd.testing.assert_frame_equal(actual, to_pandas(expected_df, "id"), rtol=1e-9)


def test_compaction_merges_batches_and_deletes_only_current_run_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FAN_IN", 2)
    previous_run, current_run = (
        tables.BatchTable(
            spark, str(tmp_path), StructType.fromDDL("k int, v int"), ["k"]
        )
        for _ in "12"
    )
    expected = {}
    assert previous_run.read().count() == 0
    for batch_id, table in enumerate([previous_run, *[current_run] * 6]):
        rows = [(batch_id, batch_id), (batch_id + 1, batch_id)]
        table.write(create_local_df(spark, table.schema, rows), batch_id)
        expected.update(rows)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert sorted(current_run.read(since=6).collect()) == rows
    assert {path.name for path in tmp_path.glob("batch-*")} == {
        "batch-0",
        "batch-0-to-3",
        "batch-4-to-5",
        "batch-6",
    }


def test_segment_summary_serialization_is_lossless(spark):
    dtype = series._build_summary_dtype(1, 1)
    schema = "time bigint, span bigint, n_rows bigint, plain array<double>, trended array<double>"
    segments_df = spark.createDataFrame(
        [(2**62 + 1, -1, 3, [0.1, 2.0], [0.0, 0.0, None, None])], schema
    )
    expected = np.array(
        [(2**62 + 1, -1, 3, [[0.1, 2.0]], [[0.0, 0.0, np.nan, np.nan]])], dtype
    )
    assert (
        segments_df.select(series._serialize_summary(dtype)).first()[0]
        == expected.tobytes()
    )
