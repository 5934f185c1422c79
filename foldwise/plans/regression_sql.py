"""DuckDB reference queries used to test the regression jobs that have exact results."""

from foldwise.sources.schemas import BASIS_FEATURES, RIDGE_FEATURES

BASIS_EXPANSION = f"""
WITH features AS (
    SELECT id, if(isfinite(y), y, NULL) AS y, [if(isfinite(x), x, NULL) FOR x IN [{", ".join(BASIS_FEATURES)}]] AS xs
    FROM basis_samples
), expanded AS (
    SELECT id, y, xs || [x * x FOR x IN xs] || [exp(x) FOR x IN xs] || [cos(x) FOR x IN xs] || [1] AS raw FROM features
)
SELECT id, y, [if(isfinite(t), t, NULL) FOR t IN raw] AS terms, y IS NOT NULL AND list_count(terms) = 21 AS complete
FROM expanded
"""

FOLD_TRAINING_GRAM = f"""
WITH folded AS (
    SELECT ntile(10) OVER (ORDER BY line_no) - 1 AS own_fold, variables
    FROM (SELECT line_no, [1, {", ".join(RIDGE_FEATURES)}, y] AS variables FROM ridge_samples)
    WHERE len([v FOR v IN variables IF isfinite(v)]) = 15
), cells AS (
    SELECT fold, i, unnest(range(i, 15)) AS j FROM (SELECT fold, unnest(range(15)) AS i FROM range(10) folds(fold))
)
SELECT fold::INT AS fold, i::INT AS i, j::INT AS j, coalesce(sum(variables[i + 1] * variables[j + 1]), 0) AS product_sum
FROM cells LEFT JOIN folded ON own_fold <> fold
GROUP BY ALL
"""
