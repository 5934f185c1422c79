"""DuckDB reference query used to test the preprocessing stages of kernel pipeline cross-validation."""

from foldwise.plans.patient_features_sql import RAW_FEATURES_CTE
from foldwise.sources.schemas import LAB_TARGETS

PIPELINE_INPUTS = f"""
WITH {RAW_FEATURES_CTE}, folded AS (
    SELECT target, pid, label::INT AS label, (ntile(5) OVER (PARTITION BY target, label ORDER BY pid) - 1)::INT AS fold
    FROM patient_labels UNPIVOT (label FOR target IN ({", ".join(LAB_TARGETS)}))
    WHERE label IN (0, 1) AND pid IN (SELECT pid FROM hours WHERE split = 'train')
), inputs AS (
    FROM folded JOIN raws USING (pid) WHERE split = 'train'
), stages AS (
    SELECT target, held AS fold, feature, avg(raw) AS mean, stddev_pop(raw) * sqrt(count(raw) / count(*)) AS deviation
    FROM inputs JOIN range(5) folds(held) ON held != inputs.fold
    GROUP BY target, held, feature
)
SELECT target, pid, fold, label,
       sqrt(coalesce(sum(((raw - mean) / if(deviation < 1e-9, 1, deviation)) ** 2), 0)) AS input_length
FROM inputs LEFT JOIN stages USING (target, fold, feature)
GROUP BY ALL
"""
