"""Summary features for panel data (repeated measurements per entity) with user-defined column names."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from foldwise.functions import constant, sql
from foldwise.operators.columns import numbered_names, replace_columns, to_long
from foldwise.operators.scaling import Chain, fit_imputer_and_standardizer
from foldwise.operators.series import summarize_entities
from foldwise.plans.job import Job, Source
from foldwise.sources.model_store import load_model, storable
from foldwise.sources.schemas import TableSchema

# The default panel: order lines grouped by part and ordered by ship date.
ORDER_LINES_SCHEMA = (
    "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double, l_extendedprice double, "
    "l_discount double, l_tax double, l_shipdate timestamp_ntz"
)
# Block boundaries are serialized as JSON, which would round timestamps to milliseconds, so sort by epoch microseconds.
SORT_EXPRESSIONS = {
    "double": sql.finite("{0}"),
    "float": sql.finite("double({0})"),
    "timestamp": "unix_micros({0})",
    "timestamp_ntz": "timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {0})",
}


@storable
@dataclass(frozen=True)
class Panel:
    """Column roles for panel data: the entity key, sort columns, signals and signals that get a gradient feature.

    Once `scaling` is set, the panel is a fitted transformer that can be applied to any table with these columns.
    """

    entity: str
    order: tuple[str, ...]
    signals: tuple[str, ...]
    trended: tuple[str, ...]
    fill: bool = False
    scaling: Chain | None = None

    def __post_init__(self) -> None:
        if not self.signals or not set(self.trended) <= set(self.signals):
            raise ValueError("a panel needs signals, and only those can be trended")

    @property
    def features(self) -> dict[str, str]:
        """Map internal column aliases to feature names. Aliases keep arbitrary user-supplied names out of SQL."""
        mean_features = dict(
            zip(numbered_names("signal", len(self.signals)), self.signals, strict=True)
        )
        return mean_features | {
            f"gradient_{alias}": f"gradient_{name}"
            for alias, name in mean_features.items()
            if name in self.trended
        }

    def summarize(self, rows: DataFrame) -> DataFrame:
        """Aggregate unscaled features per non-null `entity`, sorting its rows by `order`, then signals, nulls last."""
        dtypes = dict(rows.dtypes)
        signal_cols = numbered_names("signal", len(self.signals))
        signal_exprs = [
            sql.finite(f"double({sql.quoted(name)})") for name in self.signals
        ]
        sort_exprs = [
            SORT_EXPRESSIONS.get(dtypes[name], "{0}").format(sql.quoted(name))
            for name in self.order
        ] + signal_exprs
        sort_keys = [key for expr in sort_exprs for key in (f"{expr} IS NULL", expr)]
        order_cols = numbered_names("order", len(sort_keys))
        aliased_df = rows.selectExpr(
            sql.quoted(self.entity), *signal_exprs, *sort_keys
        ).toDF("entity", *signal_cols, *order_cols)
        trend_cols = [
            alias for alias in signal_cols if f"gradient_{alias}" in self.features
        ]
        return summarize_entities(
            aliased_df.filter("entity IS NOT NULL"),
            ["entity"],
            order_cols,
            signal_cols,
            trend_cols,
            self.fill,
        )

    def fitted_to(self, summary_df: DataFrame) -> Panel:
        """Return a copy with mean imputation and scaling fitted on `summary_df`. All-null features are dropped."""
        return replace(
            self, scaling=fit_imputer_and_standardizer(summary_df, list(self.features))
        )

    def scale(self, summary_df: DataFrame) -> DataFrame:
        """Impute and scale a summary, then unpivot it to (entity, feature, raw, value)."""
        feature_cols = self.scaling.stages[-1].columns
        scaled_df = self.scaling.transform(
            replace_columns(summary_df, {f"raw_{name}": name for name in feature_cols})
        )
        long_df = to_long(
            scaled_df, ["entity"], feature_cols, "feature", raw="raw_{}", value="{}"
        )
        renamed_df = long_df.withColumn(
            "feature", constant(self.features, "map<string, string>")[col("feature")]
        )
        return renamed_df.selectExpr(
            "entity", "feature", "double(raw)", "double(value)"
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Compute features for new data using the fitted imputer and scaler."""
        return self.scale(self.summarize(rows))


def declared_panel_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    name: str = "lineitem",
    schema: str = ORDER_LINES_SCHEMA,
    entity: str = "l_partkey",
    order: Sequence[str] = ("l_shipdate", "l_orderkey", "l_linenumber"),
    signals: Sequence[str] = ("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    trended: Sequence[str] | None = None,
    fill: bool = False,
    state: str | None = None,
) -> DataFrame:
    """Compute imputed and scaled per-entity means and gradients from the table `name` with the given `schema`.

    Returns and saves (entity, feature, raw, value), where `raw` is null for a missing value. Gradients are computed
    for the `trended` signals (default: all), which are gap-filled first if `fill` is set. The fitted model is saved
    as 'panel'; pass its directory as `state` to apply it to other files without refitting, column roles included.
    """
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    unfitted_panel = Panel(
        entity,
        tuple(order),
        tuple(signals),
        tuple(signals if trended is None else trended),
        fill,
    )
    panel = load_model(spark, state) if state else unfitted_panel
    with Job(spark, source, output) as job:
        input_df = job.read(TableSchema(name, columns, required=()))
        summary_df = job.stage(
            "panel_summary",
            lambda: panel.summarize(input_df),
            panel=panel,
            schema=schema,
        )
        fitted_panel = (
            panel if state else job.fitted("panel", lambda: panel.fitted_to(summary_df))
        )
        return job.stage("panel_features", lambda: fitted_panel.scale(summary_df))
