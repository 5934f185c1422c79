"""Imputers, scalers and chains as `pyspark.ml` estimators, for use in a `Pipeline` or a `CrossValidator`.

The estimators and their models support standard Spark ML persistence, standalone or as pipeline stages. They operate
on scalar columns, so no `VectorAssembler` is required.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasRawPredictionCol,
    HasSeed,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from foldwise.models.chains import ChainSpec, fit_chains
from foldwise.models.landmarks import Accuracy
from foldwise.operators.scaling import (
    Transformer,
    impute_mean,
    impute_median,
    fit_standardizer,
)
from foldwise.sources.model_store import decode, encode

IMPUTERS = {"mean": impute_mean, "median": impute_median}


class FittedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A Spark ML model that wraps any serialisable fitted transformer, such as a `scaling.Chain`."""

    state = Param(
        Params._dummy(), "state", "the fitted state as JSON", TypeConverters.toString
    )

    @classmethod
    def of(cls, transformer: Transformer) -> FittedModel:
        return cls()._set(state=json.dumps(encode(transformer)))

    def fitted(self) -> Transformer:
        """Deserialise the fitted transformer that was passed to `of`."""
        return decode(json.loads(self.getOrDefault(self.state)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted().transform(dataset)


class _ColumnEstimator(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for estimators that operate on `inputCols` and take their params as keyword arguments."""

    def __init__(self, **params: Any):
        super().__init__()
        self._setDefault(**self._defaults())._set(**params)

    def _defaults(self) -> dict[str, Any]:
        return {}


class Imputation(_ColumnEstimator):
    """Imputes null, NaN and infinite values in place, and drops columns with no valid values in the training data."""

    strategy = Param(
        Params._dummy(),
        "strategy",
        "'mean' or the exact 'median'",
        TypeConverters.toString,
    )

    def _defaults(self) -> dict[str, Any]:
        return {"strategy": "mean"}

    def _fit(self, dataset: DataFrame) -> FittedModel:
        return FittedModel.of(
            IMPUTERS[self.getOrDefault(self.strategy)](dataset, self.getInputCols())
        )


class Standardization(_ColumnEstimator):
    """Scales columns in place to zero mean and unit population standard deviation."""

    def _fit(self, dataset: DataFrame) -> FittedModel:
        return FittedModel.of(fit_standardizer(dataset, self.getInputCols()))


class KernelChain(_ColumnEstimator, HasLabelCol, HasRawPredictionCol, HasSeed):
    """Chains a mean imputer, a scaler and a Gaussian-kernel classifier, writing the margin to `rawPredictionCol`.

    Every stage is fitted only on rows labelled 0 or 1. All settings in a param grid share the same passes over the data.
    """

    cost = Param(
        Params._dummy(), "cost", "the weight of the hinge loss", TypeConverters.toFloat
    )
    gamma = Param(
        Params._dummy(),
        "gamma",
        "the kernel's width; 0 for 1 / features",
        TypeConverters.toFloat,
    )
    kernelError = Param(
        Params._dummy(),
        "kernelError",
        "the kernel's allowed error",
        TypeConverters.toFloat,
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a unique key of the rows, if any",
        TypeConverters.toString,
    )

    def _defaults(self) -> dict[str, Any]:
        return {
            "cost": 1.0,
            "gamma": 0.0,
            "kernelError": Accuracy.error,
            "keyCol": "",
            "seed": 42,
        }

    def _fit(self, dataset: DataFrame) -> FittedModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, FittedModel]]:
        """Return (index, model) pairs. Param maps differing only in label, cost, gamma or output are fitted together."""
        spec_groups, models = defaultdict(dict), []
        for index, param_map in enumerate(paramMaps):
            get_param = self.copy(param_map).getOrDefault
            group_key = (
                tuple(get_param("inputCols")),
                get_param("keyCol"),
                Accuracy(get_param("kernelError")),
                get_param("seed"),
            )
            spec_groups[group_key][index] = ChainSpec(
                *map(get_param, ("labelCol", "cost", "gamma", "rawPredictionCol"))
            )
        for (feature_cols, *settings), specs in spec_groups.items():
            chains = fit_chains(dataset, feature_cols, list(specs.values()), *settings)
            models += zip(specs, map(FittedModel.of, chains), strict=True)
        return iter(models)
