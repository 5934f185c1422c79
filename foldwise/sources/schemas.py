"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Signals recorded during an ICU stay, in column order.
VITALS = ("rrate", "heartrate", "abpm", "abpd", "spo2", "abps")
LAB_TESTS = (
    "baseexcess",
    "fibrinogen",
    "ast",
    "alkalinephos",
    "bilirubin_total",
    "lactate",
    "troponini",
    "sao2",
    "bilirubin_direct",
    "etco2",
)
SIGNALS = (
    "age",
    *VITALS,
    "temperature",
    *LAB_TESTS,
    "glucose",
    "hgb",
    "hct",
    "ph",
    "creatinine",
    "wbc",
)

# Prediction targets per patient, in column order: lab orders, sepsis and future vital signs.
LAB_TARGETS = tuple(f"label_{test}" for test in LAB_TESTS)
SEPSIS_TARGET = "label_sepsis"
BINARY_TARGETS = (*LAB_TARGETS, SEPSIS_TARGET)
VITAL_TARGETS = ("label_rrate", "label_abpm", "label_spo2", "label_heartrate")
TARGETS = (*BINARY_TARGETS, *VITAL_TARGETS)

# Image classifiers with precomputed class probabilities.
NETWORKS = ("net_a", "net_b", "net_c")
N_CLASSES = 1000
CLASS_COLUMNS = tuple(f"class{i}" for i in range(1, N_CLASSES + 1))

MEAN_FEATURES = tuple(f"x{i}" for i in range(1, 11))
RIDGE_FEATURES = tuple(f"x{i}" for i in range(1, 14))
BASIS_FEATURES = tuple(f"x{i}" for i in range(1, 6))


@dataclass(frozen=True)
class TableSchema:
    """A table's name, column SQL types, non-nullable columns, and training-only columns that test files may omit."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]
    train_only: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


def _double_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def patient_hours(signals: Iterable[str]) -> TableSchema:
    """Build the schema for hourly patient readings of the given signals."""
    keys = {"line_no": "bigint", "split": "string", "pid": "bigint", "hour_no": "int"}
    return TableSchema("patient_hours", keys | _double_columns(signals), tuple(keys))


MEAN_SAMPLES = TableSchema(
    "mean_samples",
    {"id": "bigint", "split": "string", **_double_columns(["y", *MEAN_FEATURES])},
    ("id", "split"),
    ("y",),
)
RIDGE_SAMPLES = TableSchema(
    "ridge_samples",
    {"line_no": "bigint", **_double_columns(["y", *RIDGE_FEATURES])},
    ("line_no",),
)
BASIS_SAMPLES = TableSchema(
    "basis_samples",
    {"id": "bigint", **_double_columns(["y", *BASIS_FEATURES])},
    ("id",),
)
PATIENT_HOURS = patient_hours(SIGNALS)
PATIENT_LABELS = TableSchema(
    "patient_labels", {"pid": "bigint", **_double_columns(TARGETS)}, ("pid",)
)
PATIENT_FORECASTS = TableSchema(
    "patient_forecasts",
    {"submission_id": "bigint", "pid": "bigint", **_double_columns(TARGETS)},
    ("submission_id", "pid"),
)
PROTEIN_VARIANTS = TableSchema(
    "protein_variants",
    {"line_no": "bigint", "split": "string", "seq": "string", "active": "int"},
    ("line_no", "split"),
    ("active",),
)
TRIPLET_LINES = TableSchema(
    "triplet_lines",
    {"line_no": "bigint", "split": "string", "line": "string"},
    ("line_no", "split"),
)
PHOTO_FILES = TableSchema(
    "photo_files", {"file_name": "string", "content": "binary"}, ("file_name",)
)
PHOTO_PIXELS = TableSchema(
    "photo_pixels",
    {
        "photo_id": "string",
        "height": "int",
        "width": "int",
        "channels": "int",
        "pixels": "binary",
    },
    ("photo_id",),
)
PHOTO_CLASSES = TableSchema(
    "photo_classes",
    {"photo_id": "string", "network": "string", "probs": "array<float>"},
    ("photo_id", "network"),
)
BACKBONE_UNITS = TableSchema(
    "backbone_units",
    {
        "unit_id": "bigint",
        "layer": "string",
        "unit_no": "int",
        "class_name": "string",
        "bias": "double",
        "weights": "array<double>",
    },
    ("unit_id", "layer", "unit_no", "bias", "weights"),
)
