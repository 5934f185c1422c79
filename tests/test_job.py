import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from foldwise import cli
from foldwise.models.linear import LinearModel
from foldwise.operators.scaling import Chain, Imputer
from foldwise.plans.job import Job
from foldwise.runtime import get_shared_folder
from foldwise.sources import files
from foldwise.sources.model_store import IncompleteModel, load_model, save_model
from foldwise.sources.schemas import TableSchema
from tests.helpers import load

NUMBERS = TableSchema("numbers", {"n": "bigint"}, ("n",))


def test_stage_is_rebuilt_only_when_stale_or_corrupt(spark, tmp_path):
    builds = []

    def run_job(factor):
        with Job(spark, tmp_path, tmp_path / "out") as job:
            numbers_df = job.read(NUMBERS)

            def build():
                builds.append(factor)
                return numbers_df.selectExpr(f"n * {factor} AS n")

            return sorted(
                row.n for row in job.stage("scaled", build, factor=factor).collect()
            ), len(builds)

    pd.DataFrame({"n": [1, 2]}).to_parquet(tmp_path / "numbers.parquet")
    assert [run_job(2), run_job(2), run_job(3)] == [
        ([2, 4], 1),
        ([2, 4], 1),
        ([3, 6], 2),
    ]
    next((tmp_path / "out" / "stages" / "scaled").glob("part-*")).write_bytes(b"")
    assert run_job(3) == ([3, 6], 3)
    pd.DataFrame({"n": [1, 2, 3]}).to_parquet(tmp_path / "numbers.parquet")
    assert run_job(3) == ([3, 6, 9], 4)


def test_stage_is_rebuilt_after_same_size_edit_in_input_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    for number in (41, 77):
        (tmp_path / "numbers" / "a.csv").write_text(f"n\n{number}\n")
        with Job(spark, tmp_path, tmp_path / "out") as job:
            assert job.stage("copy", job.read(NUMBERS).distinct).collect() == [
                (number,)
            ]


def test_side_output_error_fails_job(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), Job(spark, tmp_path, tmp_path) as job:
        job.meanwhile(lambda: 1 / 0)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table numbers"), Job(
        spark, tmp_path
    ) as job:
        job.read(NUMBERS)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_model_store_round_trips_and_rejects_incomplete_models(spark, tmp_path):
    model = Chain(
        (
            Imputer({"x": 0.1 + 0.2}, ("gone",)),
            LinearModel(("x",), np.array([1 / 3]), -2.0),
        )
    )
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
    files.write_text(spark, f"{tmp_path}/model.json", "[]")
    with pytest.raises(IncompleteModel):
        load_model(spark, str(tmp_path))
    (tmp_path / "model.json").write_text("[")
    with pytest.raises(IncompleteModel):
        load_model(spark, str(tmp_path))


def test_cli_runs_job_on_plain_csv_file(spark, tiny, tmp_path):
    samples_pdf = load(tiny, "ridge_samples").sort_values("line_no")
    samples_pdf.drop(columns="line_no").to_csv(tmp_path / "rows.csv", index=False)
    args = [
        "--table",
        f"ridge_samples={tmp_path}/rows.csv",
        "--output",
        f"{tmp_path}/out",
        "--alphas",
        "1",
        "10",
    ]
    cli.main(["ridge_cv_report", *args])
    expected = [
        row.rmse
        for row in cli.discover_jobs()["ridge_cv_report"](spark, tiny).collect()[1:3]
    ]
    np.testing.assert_allclose(np.loadtxt(tmp_path / "out" / "errors.csv"), expected)
    assert len(pd.read_parquet(tmp_path / "out" / "result")) == 2


def test_every_job_has_subcommand_with_matching_defaults():
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        options = vars(parser.parse_args([name, "--input", "in", "--output", "out"]))
        assert all(
            options.get(key) == value
            for key, value in (job.__kwdefaults__ or {}).items()
        )


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            files.write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_model_loads_in_process_that_imports_only_model_store(spark, tmp_path):
    save_model(spark, Imputer({"x": 1.5}), str(tmp_path))
    script = "import json, sys; from foldwise.sources.model_store import decode; print(decode(json.load(sys.stdin)))"
    model_json = (tmp_path / "model.json").read_text()
    root = Path(cli.__file__).parents[1]
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=model_json, text=True, cwd=root
    )
    assert stdout.strip() == repr(Imputer({"x": 1.5}))
