"""DuckDB reference queries used to test the unshuffled fold and class weight jobs."""

from foldwise.sources.schemas import BINARY_TARGETS

_LABELLED_CTE = f"""
labelled AS (
    SELECT target, pid, label::INT AS label FROM patient_labels UNPIVOT (label FOR target IN ({", ".join(BINARY_TARGETS)}))
    WHERE label IN (0, 1)
)"""

ORDERED_FOLDS = """
WITH placed AS (
    SELECT line_no, row_number() OVER file - 1 AS place, (ntile(10) OVER file - 1)::INT AS consecutive_fold,
           count(*) OVER () // 10 AS block_size
    FROM ridge_samples WINDOW file AS (ORDER BY line_no)
)
SELECT line_no, place, consecutive_fold, if(place < 10 * block_size, place // block_size, NULL)::INT AS block_fold,
       (place % 10)::INT AS strided_fold
FROM placed
"""

STRATIFIED_FOLDS = f"""
WITH {_LABELLED_CTE}
SELECT *, count(*) OVER (PARTITION BY target, fold) AS fold_size
FROM (SELECT *, (ntile(10) OVER (PARTITION BY target, label ORDER BY pid) - 1)::INT AS fold FROM labelled)
"""

BALANCED_LABEL_WEIGHTS = f"""
WITH {_LABELLED_CTE}
SELECT *, count(*) OVER (PARTITION BY target, label) AS class_count,
       count(*) OVER flag / (count(DISTINCT label) OVER flag * class_count) AS weight,
       avg(label) OVER flag AS positive_share,
       (1 - positive_share) / nullif(positive_share, 0) AS positive_weight
FROM labelled WINDOW flag AS (PARTITION BY target)
"""
