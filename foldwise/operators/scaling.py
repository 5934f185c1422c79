"""Imputers and scalers that are fitted on training data and then applied unchanged to any DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from foldwise.functions import sql
from foldwise.operators.columns import (
    non_finite_to_null,
    replace_columns,
    require_columns,
)
from foldwise.operators.profile import exact_medians, aggregate_per_column
from foldwise.sources.model_store import storable

MIN_STDDEV = 1e-9


class Transformer(Protocol):
    """A fitted model that transforms one DataFrame into another."""

    def transform(self, df: DataFrame) -> DataFrame: ...


@storable
@dataclass(frozen=True)
class Imputer:
    """Fills missing values with a per-column constant and drops columns that were entirely missing in training."""

    fills: dict[str, float]
    dropped: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fills)

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns, "the input of a fitted imputer")
        fill_exprs = {
            name: f"coalesce({sql.finite(f'`{name}`')}, {sql.number(fill)})"
            for name, fill in self.fills.items()
        }
        return replace_columns(df, fill_exprs).drop(*self.dropped)


@storable
@dataclass(frozen=True)
class Standardizer:
    """Subtracts the training mean and divides by the training standard deviation. Missing values become null."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @property
    def columns(self) -> list[str]:
        return list(self.means)

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns, "the input of a fitted scaler")
        scale_exprs = {
            name: f"({sql.finite(f'`{name}`')} - {sql.number(mean)}) * {sql.number(1 / self.deviations[name])}"
            for name, mean in self.means.items()
        }
        return replace_columns(df, scale_exprs)


@storable
@dataclass(frozen=True)
class Chain:
    """Fitted stages that are applied, saved and loaded as one model."""

    stages: tuple[Transformer, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def fit_pipeline(
    train: DataFrame, *fit_funcs: Callable[[DataFrame], Transformer]
) -> Chain:
    """Fit each stage on `train` as transformed by the preceding stages."""
    stages = []
    for fit in fit_funcs:
        stages.append(fit(train))
        train = stages[-1].transform(train)
    return Chain(tuple(stages))


def _build_imputer(
    names: Sequence[str], fill_values: dict[str, float | None]
) -> Imputer:
    valid_fills = {
        name: fill_values[name] for name in names if fill_values.get(name) is not None
    }
    return Imputer(
        valid_fills, tuple(name for name in names if name not in valid_fills)
    )


def impute_mean(train: DataFrame, names: Sequence[str]) -> Imputer:
    """Fit an imputer that fills missing values with the training mean."""
    return _build_imputer(
        names, dict(aggregate_per_column(train, names, (), "avg(value)").collect())
    )


def impute_median(train: DataFrame, names: Sequence[str]) -> Imputer:
    """Fit an imputer that fills missing values with the exact training median."""
    return _build_imputer(
        names, dict(exact_medians(non_finite_to_null(train, names), names).collect())
    )


def _build_standardizer(
    train: DataFrame, names: Sequence[str], stddev_expr: str
) -> Standardizer:
    means = dict.fromkeys(names)
    stddevs = dict.fromkeys(names, 1.0)
    moments = aggregate_per_column(train, names, (), "avg(value)", stddev_expr)
    for name, mean, stddev in moments.collect():
        means[name] = mean
        if mean is not None and stddev >= MIN_STDDEV:
            stddevs[name] = stddev
    return Standardizer(means, stddevs)


def fit_standardizer(train: DataFrame, names: Sequence[str]) -> Standardizer:
    """Fit a scaler for zero mean and unit population standard deviation. Constant columns are only centred."""
    return _build_standardizer(train, names, "stddev_pop(value)")


def fit_imputer_and_standardizer(train: DataFrame, names: Sequence[str]) -> Chain:
    """Fit the equivalent of `impute_mean` then `fit_standardizer` in one pass. Missing values become exactly 0."""
    scaler = _build_standardizer(
        train, names, "stddev_pop(value) * sqrt(count(value) / count(*))"
    )
    imputer = _build_imputer(names, scaler.means)
    return Chain(
        (
            imputer,
            Standardizer(
                imputer.fills,
                {name: scaler.deviations[name] for name in imputer.columns},
            ),
        )
    )
