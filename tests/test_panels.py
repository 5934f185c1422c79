import pytest

from foldwise.plans.panels import declared_panel_features
from foldwise.plans.patient_features import patient_summary_features

# Synthetic, unsorted readings for two machines, plus one row with a null machine key.
READINGS_CSV = "Machine,day,Oil level,noise.db,never\na,2,4,1,\na,1,1,,\na,4,10,2,\na,3,nan,3,\nb,1,7,5,\n,1,99,99,\n"
READINGS_CONFIG = {
    "name": "readings",
    "schema": "Machine string, day int, `Oil level` double, `noise.db` double, never double",
    "entity": "Machine",
    "order": ["day"],
    "signals": ["Oil level", "noise.db", "never"],
    "trended": ["Oil level"],
}


def compute_features(spark, data_dir, csv_text, **options) -> dict:
    data_dir.mkdir(exist_ok=True)
    (data_dir / "readings.csv").write_text(csv_text)
    features_df = declared_panel_features(
        spark, data_dir, data_dir / "out", **READINGS_CONFIG, **options
    )
    return {row[:2]: row[2:] for row in features_df.collect()}


def test_gradient_does_not_span_missing_values_and_saved_state_applies_to_new_data(
    spark, tmp_path
):
    assert compute_features(spark, tmp_path, READINGS_CSV) == {
        ("a", "Oil level"): (5, -1),
        ("a", "noise.db"): (2, -1),
        ("a", "gradient_Oil level"): (3, 0),
        ("b", "Oil level"): (7, 1),
        ("b", "noise.db"): (5, 1),
        ("b", "gradient_Oil level"): (None, 0),
    }
    new_csv = READINGS_CSV.split("\n")[0] + "\nc,1,9,,8\n"
    assert compute_features(
        spark, tmp_path / "later", new_csv, state=f"{tmp_path}/out/models/panel"
    ) == {
        ("c", "Oil level"): (9, 3),
        ("c", "noise.db"): (None, 0),
        ("c", "gradient_Oil level"): (None, 0),
    }


def test_fill_option_forward_fills_missing_values(spark, tmp_path):
    features = compute_features(spark, tmp_path, READINGS_CSV, fill=True)
    assert (features["a", "Oil level"][0], features["a", "gradient_Oil level"][0]) == (
        19 / 4,
        3,
    )


@pytest.mark.parametrize(("fill", "gradient"), [(True, 4), (False, 2)])
def test_patient_summary_features_support_custom_signals(
    spark, tmp_path, fill, gradient
):
    (tmp_path / "train.csv").write_text(
        "pid,Time,pulse,weight\n1,1,60,80\n1,2,62,\n1,3,,\n1,4,72,\n"
    )
    source = {"patient_hours": tmp_path / "train.csv"}
    features_df = patient_summary_features(
        spark, source, signals=["pulse", "weight"], trended=["pulse"], fill=fill
    )
    assert dict(
        features_df.filter("feature != 'pulse'").select("feature", "raw").collect()
    ) == {
        "weight": 80,
        "gradient_pulse": gradient,
    }
