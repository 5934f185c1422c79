import numpy as np
import pandas as pd
import pytest

from foldwise.plans import kernels
from foldwise.plans.kernels_sql import PIPELINE_INPUTS
from foldwise.plans.patient_features import SUMMARY_FEATURES
from foldwise.plans.patient_features_sql import PATIENT_SUMMARY_FEATURES
from foldwise.sources.model_store import load_model
from foldwise.sources.schemas import LAB_TARGETS
from tests import brute_force
from tests.helpers import assert_same_table, load, run_sql, to_pandas, to_spark


def load_feature_matrix(data_dir, value_col: str) -> pd.DataFrame:
    long_pdf = run_sql(PATIENT_SUMMARY_FEATURES, data_dir).to_pandas()
    return long_pdf.pivot(index=["split", "pid"], columns="feature", values=value_col)


@pytest.mark.parametrize(("error", "partners"), [(0.01, 2048), (0.03, 200)])
def test_kernel_approximation_is_within_error_bound(
    spark, small, tmp_path, monkeypatch, error, partners
):
    monkeypatch.setattr(kernels, "PARTNERS", partners)
    actual = to_pandas(
        kernels.approx_kernel_features(spark, small, tmp_path, error=error),
        "split",
        "pid",
    )
    points = load_feature_matrix(small, "value").to_numpy()
    vectors = np.stack(actual.features).astype(float)
    residuals = vectors @ vectors.T - np.exp(
        [-np.square(points - point).mean(axis=1) for point in points]
    )
    is_train = (actual.split == "train").to_numpy()
    train_residuals = residuals[np.ix_(is_train, is_train)][
        ~np.eye(is_train.sum(), dtype=bool)
    ]
    assert np.sqrt(np.mean(train_residuals**2)) == pytest.approx(
        actual.rms_error[0], abs=1e-6 if partners > 1000 else 0.002
    )
    assert (
        error / 2 < actual.rms_error[0] <= error
        and vectors.shape[1] < is_train.sum() / 2
    )
    assert np.sqrt(np.mean(residuals[np.ix_(~is_train, is_train)] ** 2)) < 2 * error

    chosen = pd.read_parquet(tmp_path / "reports" / "lengths").query("chosen").iloc[0]
    assert (chosen.length, chosen.rms_error) == (vectors.shape[1], actual.rms_error[0])


def test_kernel_features_are_independent_of_file_layout_and_test_split(
    spark, rough, restored, tmp_path
):
    load(restored, "patient_hours").query("split == 'train'").to_parquet(
        tmp_path / "patient_hours.parquet"
    )
    full_df, train_only_df = (
        kernels.approx_kernel_features(spark, source) for source in (rough, tmp_path)
    )
    assert_same_table(
        full_df.where("split = 'train'").toArrow(),
        train_only_df.toArrow(),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("n_train", [0, 1])
def test_kernel_features_with_zero_or_one_training_patient(
    spark, tiny, tmp_path, n_train
):
    hours = load(tiny, "patient_hours")
    hours[(hours.split == "test") | (hours.pid < n_train)].to_parquet(
        tmp_path / "patient_hours.parquet"
    )
    rows = kernels.approx_kernel_features(spark, tmp_path).collect()
    assert {(len(row.features), row.rms_error) for row in rows} == (
        {(1, None)} if n_train else set()
    )


def test_cross_validation_scores_each_fold_without_leakage(
    spark, rough, restored, tmp_path
):
    result_df = kernels.flag_chain_cross_validation(spark, rough, tmp_path)
    actual = to_pandas(result_df, "target", "pid")
    labels = load(rough, "patient_labels").set_index("pid").sort_index()
    raw_features = (
        load_feature_matrix(rough, "raw").loc["train"].reindex(columns=SUMMARY_FEATURES)
    )
    for target in LAB_TARGETS:
        target_pdf = actual[actual.target == target]
        valid_labels = labels[target][
            labels[target].isin([0, 1]) & labels.index.isin(raw_features.index)
        ]
        assert (target_pdf.pid.tolist(), target_pdf.label.tolist()) == (
            valid_labels.index.tolist(),
            valid_labels.tolist(),
        )
        for _, class_pdf in target_pdf.groupby("label"):
            chunks = np.array_split(class_pdf.fold.to_numpy(), 5)
            assert all((chunk == fold).all() for fold, chunk in enumerate(chunks))
        for fold, holdout_pdf in target_pdf.groupby("fold"):
            train_pdf = target_pdf[target_pdf.fold != fold]
            x_train = raw_features.loc[train_pdf.pid].dropna(axis=1, how="all")
            stddevs = (
                x_train.fillna(x_train.mean())
                .std(ddof=0)
                .mask(lambda std: std < 1e-9, 1)
            )
            x_scaled = (
                (raw_features.loc[holdout_pdf.pid, x_train.columns] - x_train.mean())
                / stddevs
            ).fillna(0)
            np.testing.assert_allclose(
                holdout_pdf.input_length, np.linalg.norm(x_scaled, axis=1), rtol=1e-9
            )
            assert set(holdout_pdf.margin.notna()) == {train_pdf.label.nunique() == 2}
            is_auc_defined = (
                min(train_pdf.label.nunique(), holdout_pdf.label.nunique()) == 2
            )
            expected_auc = (
                brute_force.auc(holdout_pdf.label, holdout_pdf.margin)
                if is_auc_defined
                else np.nan
            )
            np.testing.assert_allclose(holdout_pdf.fold_auc, expected_auc)

    holdout_pdf = actual[(actual.target == LAB_TARGETS[0]) & (actual.fold == 2)]
    loaded_model = load_model(spark, f"{tmp_path}/models/{LAB_TARGETS[0]}_fold_2")
    scored_df = loaded_model.transform(
        to_spark(spark, raw_features.loc[holdout_pdf.pid].reset_index())
    )
    np.testing.assert_allclose(
        to_pandas(scored_df, "pid").margin, holdout_pdf.margin, atol=1e-9
    )
    assert len(pd.read_parquet(tmp_path / "reports" / "fold_auc")) == 50
    assert_same_table(
        result_df.drop("margin", "fold_auc").toArrow(), run_sql(PIPELINE_INPUTS, rough)
    )
    assert_same_table(
        kernels.flag_chain_cross_validation(spark, restored).toArrow(),
        result_df.toArrow(),
    )
