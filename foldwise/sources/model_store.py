"""Save and load fitted models as JSON, which, unlike pickle, cannot execute arbitrary code on load."""

from __future__ import annotations

import base64
import dataclasses
import hashlib
import importlib
import json
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from foldwise.sources import files

MODEL_FILE = "model.json"
CHECKSUM_FILE = "model.sha256"

_CLASSES: dict[tuple[str, str], type] = {}


class IncompleteModel(Exception):
    """Raised when a model is missing or only partially written."""


def storable(cls: type) -> type:
    """Register a dataclass as serializable. Fields may be numbers, strings, tuples, dicts, arrays or storables."""
    _CLASSES[cls.__module__, cls.__name__] = cls
    return cls


def encode(value: Any) -> Any:
    """Convert a model to JSON-serializable values."""
    if dataclasses.is_dataclass(value):
        if type(value) not in _CLASSES.values():
            raise TypeError(f"{type(value).__name__} is not marked as storable")
        fields = {
            field.name: encode(getattr(value, field.name))
            for field in dataclasses.fields(value)
        }
        return {
            "module": type(value).__module__,
            "class": type(value).__name__,
            "fields": fields,
        }
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.str,
            "shape": value.shape,
            "bytes": base64.b64encode(value.tobytes()).decode(),
        }
    if isinstance(value, dict):
        return {"entries": {key: encode(entry) for key, entry in value.items()}}
    if isinstance(value, list | tuple):
        return [encode(entry) for entry in value]
    return value.item() if isinstance(value, np.generic) else value


def decode(value: Any) -> Any:
    """Reconstruct a model from the output of `encode`. Lists are restored as tuples."""
    match value:
        case {"module": module, "class": name, "fields": fields}:
            if module.startswith("foldwise."):
                importlib.import_module(module)
            return _CLASSES[module, name](
                **{field: decode(entry) for field, entry in fields.items()}
            )
        case {"dtype": dtype, "shape": shape, "bytes": content}:
            return np.frombuffer(base64.b64decode(content), dtype).reshape(shape).copy()
        case {"entries": entries}:
            return {key: decode(entry) for key, entry in entries.items()}
        case list():
            return tuple(decode(entry) for entry in value)
    return value


def _compute_checksum(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def save_model(spark: SparkSession, model: Any, folder: str) -> None:
    """Write the model, then its checksum, which serves as the commit marker."""
    model_json = json.dumps(encode(model))
    files.write_text(spark, f"{folder}/{MODEL_FILE}", model_json)
    files.write_text(spark, f"{folder}/{CHECKSUM_FILE}", _compute_checksum(model_json))


def load_model(spark: SparkSession, folder: str) -> Any:
    """Load a model written by `save_model`. Raise IncompleteModel if it is missing or fails its checksum."""
    model_json = files.read_text(spark, f"{folder}/{MODEL_FILE}")
    if model_json is None or files.read_text(
        spark, f"{folder}/{CHECKSUM_FILE}"
    ) != _compute_checksum(model_json):
        raise IncompleteModel(f"{folder} holds no complete model")
    return decode(json.loads(model_json))
