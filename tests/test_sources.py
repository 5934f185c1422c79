import zipfile

import numpy as np
import pandas as pd
import pytest

from foldwise.operators.columns import select_features
from foldwise.plans.forecasts import submission_score, submission_zip_exchange
from foldwise.plans.forecasts_sql import SUBMISSION_SCORE
from foldwise.plans.readings import export_readings_csv, ingest_readings
from foldwise.runtime import create_local_df
from foldwise.sources import archives, files
from foldwise.sources.delimited import (
    read_item_vectors,
    read_csv_inferred,
    write_item_vectors,
)
from foldwise.sources.file_lists import COUNT_FILE, FileManifest
from foldwise.sources.schemas import PROTEIN_VARIANTS, TRIPLET_LINES, TableSchema
from foldwise.sources.tables import read_table
from foldwise.sources.text import read_triplets, write_values
from tests.helpers import assert_same_table, load, run_sql, read_text_lines, to_pandas

POINTS = TableSchema("points", {"id": "bigint", "x": "double"}, ("id",))
# Synthetic records; the last four are deliberately malformed.
POINTS_CSV = "Id,x\n1,1.5\n2,NA\n3,\n4,-inf\n5,NaN\n6,oops\n,2\n7\n8,1,2\n"
EXPECTED_VALID_POINTS = [(1, 1.5), (2, None), (3, None), (4, None), (5, None)]
EXPECTED_REJECTED_POINTS = {
    "6,oops": "x is not a valid double",
    ",2": "id is not a valid bigint",
    "7": "wrong number of fields",
    "8,1,2": "wrong number of fields",
}


@pytest.mark.parametrize("name", ["points.csv", "points.zip"])
def test_missing_values_become_null_and_malformed_lines_are_rejected(
    spark, tmp_path, name
):
    (tmp_path / "points.csv").write_text(POINTS_CSV)
    with zipfile.ZipFile(tmp_path / "points.zip", "w") as archive:
        archive.writestr("./_points.csv", POINTS_CSV)
        archive.writestr("__MACOSX/._points.csv", b"\0\5")
        archive.writestr("only_header.csv", "id,x\n")
    valid_df, rejected_df = read_table(spark, POINTS, str(tmp_path / name))
    assert sorted(valid_df.collect()) == EXPECTED_VALID_POINTS
    assert valid_df.count() == len(EXPECTED_VALID_POINTS)
    assert (
        dict(rejected_df.select("line", "reason").collect()) == EXPECTED_REJECTED_POINTS
    )


def test_large_archive_is_read_across_multiple_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PORTION_BYTES", 2 * len(POINTS_CSV))
    with zipfile.ZipFile(tmp_path / "many points.zip", "w") as archive:
        for index in range(12):
            archive.writestr(f"points-{index}.csv", POINTS_CSV)
    df, _ = read_table(spark, POINTS, str(tmp_path / "many points.zip"))
    assert sorted(df.collect(), key=lambda row: row.id) == [
        row for row in EXPECTED_VALID_POINTS for _ in range(12)
    ]
    assert df.selectExpr("spark_partition_id()").distinct().count() == 6


@pytest.mark.parametrize(
    "names", [["a.zip", "_b.zip", ".c.zip", "_late/d.zip"], ["_b.zip"]]
)
def test_reads_archives_with_dot_or_underscore_prefix(spark, tmp_path, names):
    (tmp_path / "_late").mkdir()
    (tmp_path / "._a.zip").write_bytes(b"\0\5")
    for index, name in enumerate(names):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            archive.writestr("points.csv", f"id,x\n{index},1\n")
    assert sorted(
        row.id for row in read_table(spark, POINTS, str(tmp_path))[0].collect()
    ) == list(range(len(names)))


def test_file_listing_is_paginated_and_matches_hadoop_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "NAMES_PER_PAGE", 4)
    (tmp_path / "below").mkdir()
    names = [
        *(f"{index}.txt" for index in range(7)),
        "_a b%20",
        ".hidden",
        "below/deep",
    ]
    for name in names:
        (tmp_path / name).write_text(name)
    listing_df = files.build_file_listing(spark, str(tmp_path), recursive=True)
    expected = sorted(
        (*f"file:{tmp_path}/{name}".rsplit("/", 1), len(name)) for name in names
    )
    assert (
        sorted(row[:3] for row in listing_df.collect()) == expected
        and len(listing_df.inputFiles()) == 3
    )
    assert (
        sorted(
            entry[:3] for entry in files._iter_remote_files(spark, str(tmp_path), True)
        )
        == expected
    )
    assert files.build_file_listing(spark, str(tmp_path)).count() == 9


def test_manifest_deduplicates_file_names_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    manifest = FileManifest(spark, str(tmp_path / "ledger"))
    assert manifest.read().collect() == []
    for name in ("a", "b", "c"):
        (tmp_path / "inbox" / name).write_text(name * (name != "c"))
        manifest.enter(files.build_file_listing(spark, str(tmp_path / "inbox")))
        if name == "b":
            (tmp_path / "ledger" / "arrival=1" / "_SUCCESS").unlink()
            files.write_text(spark, f"{tmp_path}/ledger/{COUNT_FILE}", "1")
    assert manifest.n_arrivals() == 2
    assert sorted(row[1:] for row in manifest.read().collect()) == [
        ("a", b"a"),
        ("b", b"b"),
        ("c", None),
    ]


def test_rejects_archive_without_csv_files(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "points.zip", "w") as archive:
        archive.writestr("._points.csv", b"\0\5")
    with pytest.raises(Exception, match="holds no CSV file"):
        read_table(spark, POINTS, str(tmp_path / "points.zip"))


def test_rejects_header_mismatch_in_any_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(POINTS_CSV)
    (tmp_path / "b.csv").write_text("x,id\n1,2\n")
    with pytest.raises(ValueError, match="the header of"):
        read_table(spark, POINTS, str(tmp_path / "b.csv"))
    with pytest.raises(Exception, match="header"):
        read_table(spark, POINTS, str(tmp_path))[0].collect()


def test_parquet_is_validated_against_declared_schema(spark, tmp_path):
    tables = {
        "narrow": {"x": np.float32([1]), "id": np.int32([2]), "more": [0]},
        "text": {"id": [1], "x": ["a"]},
    }
    for name, columns in {**tables, "short": {"id": [1]}}.items():
        pd.DataFrame(columns).to_parquet(tmp_path / f"{name}.parquet")
    assert read_table(spark, POINTS, f"{tmp_path}/narrow.parquet")[0].dtypes == list(
        POINTS.columns.items()
    )
    for name, message in {
        "text": "must be double",
        "short": "lacks the columns x",
    }.items():
        with pytest.raises(ValueError, match=message):
            read_table(spark, POINTS, f"{tmp_path}/{name}.parquet")


def test_adds_split_and_line_numbers_to_train_and_test_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text("seq,active\nNA,1\nAAAA,0\n")
    (tmp_path / "test.csv").write_text("seq\nCCCC\n")
    df, _ = read_table(
        spark, PROTEIN_VARIANTS, f"{tmp_path}/train.csv", f"{tmp_path}/test.csv"
    )
    assert sorted(df.collect()) == [
        (1, "train", "NA", 1),
        (2, "train", "AAAA", 0),
        (3, "test", "CCCC", None),
    ]


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    lines = ["", *[f"{index * 7919 % 3000:05d} 1 2" for index in range(3000)]]
    (tmp_path / "train_triplets.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        df, _ = read_table(spark, TRIPLET_LINES, f"{tmp_path}/train_triplets.txt")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    write_values(df.where("split = 'train'"), "line", ["line_no"], f"{tmp_path}/copy")
    assert read_text_lines(tmp_path / "copy") == lines


def test_readings_csv_round_trip_is_lossless(spark, restored, tmp_path):
    export_readings_csv(
        spark.read.parquet(f"{restored}/patient_hours.parquet"),
        f"{tmp_path}/patient_hours",
    )
    loaded = ingest_readings(spark, tmp_path, tmp_path / "out").toArrow()
    assert_same_table(loaded, ingest_readings(spark, restored).toArrow(), tolerance=0)
    assert {"nan", "inf", "-inf", ""} < set(
        ",".join(read_text_lines(tmp_path / "patient_hours" / "split=train")).split(",")
    )


def test_csv_round_trip_preserves_vector_keys(spark, tmp_path):
    keys = ["007", "", " padded ", 'a,"b"', "two\nlines", "#1", "\\"]
    rows = [("x y/z%", key, [0.5, float(index)]) for index, key in enumerate(keys)]
    options = {
        "key": "id",
        "vector": "v",
        "names": ["v1", "v2"],
        "partition_by": ["net"],
        "path": str(tmp_path / "v"),
    }
    write_item_vectors(
        create_local_df(spark, "net string, id string, v array<float>", rows), **options
    )
    assert sorted(read_item_vectors(spark, **options).collect()) == sorted(rows)


def test_rerun_overwrites_existing_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "ROWS_PER_ARCHIVE", 4)
    for n_rows in (50, 10):
        archives.write_zipped_csv(
            spark.range(n_rows).selectExpr("id", "id / 8 AS x"),
            "id",
            f"{tmp_path}/out put",
        )
    written = pd.concat(
        pd.read_csv(path, dtype=str)
        for path in sorted((tmp_path / "out put").glob("*.zip"))
    )
    assert written.x.tolist() == [f"{index / 8:.3f}" for index in range(10)]


def test_zipped_submissions_load_and_score_like_tables(spark, rough, tmp_path):
    keys = ["submission_id", "pid"]
    loaded = to_pandas(submission_zip_exchange(spark, rough, tmp_path), *keys)
    expected = load(rough, "patient_forecasts").drop_duplicates(keys).sort_values(keys)
    np.testing.assert_allclose(
        loaded[expected.columns], expected, atol=0.0005 + 1e-9, rtol=0
    )
    assert loaded.n_empty.tolist() == expected.isna().sum(axis=1).tolist()

    loaded[expected.columns].to_parquet(tmp_path / "patient_forecasts.parquet")
    load(rough, "patient_labels").to_parquet(tmp_path / "patient_labels.parquet")
    load(rough, "patient_labels").to_csv(tmp_path / "truth.zip", index=False)
    zipped_sources = {
        "patient_forecasts": tmp_path / "archives",
        "patient_labels": tmp_path / "truth.zip",
    }
    scores_df = submission_score(spark, zipped_sources)
    assert_same_table(scores_df.toArrow(), run_sql(SUBMISSION_SCORE, tmp_path))


def test_selects_features_from_csv_with_inferred_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("Id,y,a,b\n1,0.5,nan,2\n2,1.5,3.5,\n")
    df = select_features(read_csv_inferred(spark, f"{tmp_path}/any.csv"), "Id", "y")
    assert df.collect() == [(1, 0.5, [None, 2.0]), (2, 1.5, [3.5, None])]


def test_first_triplet_is_not_treated_as_header(spark, tmp_path):
    (tmp_path / "test_triplets.txt").write_text("00001 00002 00003\r\n4 5\n")
    df = read_triplets(spark, str(tmp_path)).select("line_no", "split", "a", "c")
    assert sorted(df.collect()) == [
        (1, "test", "00001", "00003"),
        (2, "test", None, None),
    ]


def test_rejects_vectors_with_mismatched_header(spark, tmp_path):
    (tmp_path / "vectors.csv").write_text(",v2,v1\n007,1,2\n")
    with pytest.raises(Exception, match="does not match the vector"):
        read_item_vectors(spark, str(tmp_path), "id", "v", ["v1", "v2"]).collect()
