"""DuckDB reference query used to test the features of the default order line panel."""

_SIGNALS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _format_per_signal(template: str) -> str:
    return ", ".join(map(template.format, _SIGNALS))


DECLARED_PANEL_FEATURES = f"""
WITH clean AS (
    SELECT * REPLACE ({_format_per_signal("if(isfinite({0}), {0}, NULL) AS {0}")}) FROM lineitem WHERE l_partkey IS NOT NULL
), changes AS (
    SELECT *, {_format_per_signal("{0} - lag({0}) OVER along AS gradient_{0}")} FROM clean
    WINDOW along AS (PARTITION BY l_partkey ORDER BY l_shipdate, l_orderkey, l_linenumber, {_format_per_signal("{0}")})
), summary AS (
    SELECT l_partkey AS entity, {_format_per_signal("avg({0}) AS {0}, avg(gradient_{0}) AS gradient_{0}")} FROM changes GROUP BY 1
), centred AS (
    SELECT *, coalesce(raw - avg(raw) OVER (PARTITION BY feature), 0) AS excess
    FROM summary UNPIVOT INCLUDE NULLS (raw FOR feature IN ({_format_per_signal("{0}, gradient_{0}")}))
    QUALIFY count(raw) OVER (PARTITION BY feature) > 0
)
SELECT entity, feature, raw, excess / if(deviation < 1e-9, 1, deviation) AS value
FROM (SELECT *, stddev_pop(excess) OVER (PARTITION BY feature) AS deviation FROM centred)
"""
