"""Build copies of the input tables with all the data quality issues the jobs must handle."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.sources import schemas

TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.TableSchema)
]
MISSING_VALUES = (None, float("nan"), float("inf"), float("-inf"))
DUPLICATION_KEYS = {
    "mean_samples": ("id",),
    "patient_forecasts": ("submission_id", "pid"),
}

# Synthetic edge-case rows appended to the source data.
EDGE_CASE_LINES = (
    "00001\v00002\f00003",
    "00002 00002 00002",
    "1 2 1234567",
    "a b c",
    "00001 00002 00003",
    " ",
    None,
)
EDGE_CASE_SEQUENCES = ("AC\U0001f9ecD", "acde", "A D ", "", None, "ACDEF")
EDGE_CASE_VECTORS = {
    "flat": [0.0] * 1000,
    'with "quotes", commas': [0.001] * 1000,
    "endless": [float("-inf")] * 1000,
}
EDGE_CASE_ROWS = {
    "triplet_lines": [
        {"line_no": -2 * i - split_index, "split": split, "line": line}
        for i, line in enumerate(EDGE_CASE_LINES)
        for split_index, split in enumerate(("train", "test"))
    ],
    "protein_variants": [
        {"line_no": 2**40 + i, "split": "train", "seq": seq, "active": 1}
        for i, seq in enumerate(EDGE_CASE_SEQUENCES)
    ],
    "photo_classes": [
        {"photo_id": name, "network": "net_a", "probs": probs}
        for name, probs in EDGE_CASE_VECTORS.items()
    ],
    "patient_hours": [
        {"line_no": 2**62, "split": "test", "pid": -5, "hour_no": 1},
        {"line_no": -1, "split": "train", "pid": 2**62, "hour_no": 7, "age": 50.0},
    ],
    "lineitem": [
        {"l_orderkey": 1, "l_quantity": 3.0},
        {"l_orderkey": 1, "l_partkey": -1},
        *[
            {
                "l_orderkey": i % 7,
                "l_partkey": 5,
                "l_quantity": i % 5 or None,
                "l_tax": i % 3,
            }
            for i in range(3000)
        ],
    ],
    "patient_forecasts": [{"submission_id": -(2**40), "pid": -99}],
    "patient_labels": [{"pid": 2**62, "label_ast": -1.5, "label_sepsis": 1e30}],
    "basis_samples": [
        {"id": -1, "y": 1.0, "x1": 800.0, "x2": 0.0, "x3": 0.0, "x4": 0.0, "x5": -1e200}
    ],
    "photo_pixels": [
        {"photo_id": "dot", "height": 1, "width": 1, "channels": 1, "pixels": b"\xf0"},
        {
            "photo_id": "large",
            "height": 230,
            "width": 240,
            "channels": 1,
            "pixels": bytes(range(240)) * 230,
        },
        {
            "photo_id": "overflow",
            "height": 2**16,
            "width": 2**16,
            "channels": 3,
            "pixels": b"",
        },
    ],
}


def _inject_dirty_data(name: str, table: pa.Table) -> pa.Table:
    rng, rows = np.random.default_rng(1), table.to_pylist()
    if name in DUPLICATION_KEYS:
        rows = list(
            {
                tuple(row[key] for key in DUPLICATION_KEYS[name]): row for row in rows
            }.values()
        )
    double_cols = [
        field.name
        for field in table.schema
        if field.type == pa.float64() and name != "backbone_units"
    ]
    for row_index, col_index in np.argwhere(
        rng.random((len(rows), len(double_cols))) < 0.01
    ):
        rows[row_index][double_cols[col_index]] = MISSING_VALUES[
            rng.integers(len(MISSING_VALUES))
        ]
    if name in DUPLICATION_KEYS:
        rows += rows[::7] + rows[-1:] * (len(rows) // 2)
    return pa.Table.from_pylist(rows + EDGE_CASE_ROWS.get(name, []), table.schema)


def write_dirty_tables(source_dir: Path, target_dir: Path, n_files: int) -> Path:
    for name in ["lineitem", *[table.name for table in TABLES]]:
        table = _inject_dirty_data(name, pq.read_table(source_dir / f"{name}.parquet"))
        (target_dir / f"{name}.parquet").mkdir()
        shuffled_indices = np.random.default_rng(n_files).permutation(len(table))
        for file_index, row_indices in enumerate(
            np.array_split(shuffled_indices, n_files)
        ):
            pq.write_table(
                table.take(row_indices),
                target_dir / f"{name}.parquet" / f"part-{file_index}.parquet",
            )
    return target_dir
