"""DuckDB reference queries used to test the forecast evaluation jobs."""

from foldwise.plans.readings_sql import format_each
from foldwise.sources.schemas import BINARY_TARGETS, LAB_TARGETS, TARGETS, VITAL_TARGETS

_CELLS_CTE = f"""
cells AS (
    FROM (SELECT DISTINCT * FROM patient_forecasts) UNPIVOT INCLUDE NULLS (score FOR target IN ({", ".join(TARGETS)}))
)"""

PAIRS_CTE = f"""
{_CELLS_CTE}, pairs AS (
    FROM cells JOIN (FROM patient_labels UNPIVOT (label FOR target IN ({", ".join(TARGETS)}))) USING (pid, target)
    WHERE isfinite(score) AND isfinite(label) AND (label IN (0, 1) OR target IN {VITAL_TARGETS})
), flag_pairs AS (
    FROM pairs WHERE target IN {BINARY_TARGETS}
)"""

# ROC AUC (rank-sum formula) for binary targets and R-squared for regression targets.
_TARGET_METRICS_CTE = f"""
areas AS (
    SELECT submission_id, target, count_if(label = 1)::BIGINT AS positives, count_if(label = 0)::BIGINT AS negatives,
           (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM flag_pairs
          WINDOW by_score AS (PARTITION BY submission_id, target ORDER BY score))
    GROUP BY submission_id, target
), errors AS (
    SELECT submission_id, target, count(*) AS n_pairs, avg((score - label) ** 2) AS mse, sqrt(mse) AS rmse,
           if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2
    FROM pairs WHERE target IN {VITAL_TARGETS} GROUP BY submission_id, target
), qualities AS (
    SELECT submission_id, target, auc AS quality FROM areas WHERE auc IS NOT NULL
    UNION ALL SELECT submission_id, target, r2 FROM errors WHERE r2 IS NOT NULL
)"""

_CONFUSION_COUNTS_SQL = """count_if(score > 0.5 AND label = 1)::BIGINT AS tp, count_if(score > 0.5 AND label = 0)::BIGINT AS fp,
             count_if(score <= 0.5 AND label = 1)::BIGINT AS fn, count_if(score <= 0.5 AND label = 0)::BIGINT AS tn"""
_CLASSIFICATION_METRICS_SQL = """tp / (tp + fp + 1e-7) AS "precision", tp / (tp + fn + 1e-7) AS recall,
            2 * "precision" * recall / ("precision" + recall + 1e-7) AS f1"""

FORECAST_REGRESSION_ERRORS = f"WITH {PAIRS_CTE}, {_TARGET_METRICS_CTE} FROM errors"

FORECAST_AUC = f"""
WITH {PAIRS_CTE}, {_TARGET_METRICS_CTE}
SELECT submission_id, target, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM (SELECT DISTINCT submission_id, target FROM cells WHERE target IN {BINARY_TARGETS})
LEFT JOIN areas USING (submission_id, target)
"""

FORECAST_ROC_CURVES = f"""
WITH {PAIRS_CTE}, points AS (
    SELECT submission_id, target, row_number() OVER falling AS point_no, score AS threshold,
           sum(sum(1 - label)) OVER falling / nullif(sum(sum(1 - label)) OVER curve, 0) AS fpr,
           sum(sum(label)) OVER falling / nullif(sum(sum(label)) OVER curve, 0) AS tpr
    FROM flag_pairs GROUP BY submission_id, target, score
    WINDOW curve AS (PARTITION BY submission_id, target), falling AS (curve ORDER BY score DESC)
), strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS strip_area
    FROM points WHERE fpr + tpr IS NOT NULL WINDOW along AS (PARTITION BY submission_id, target ORDER BY point_no)
)
SELECT * EXCLUDE (strip_area), sum(strip_area) OVER (PARTITION BY submission_id, target ORDER BY point_no) AS area
FROM strips
UNION ALL SELECT submission_id, target, 0, NULL, 0, 0, 0 FROM strips WHERE point_no = 1
"""

FORECAST_CONFUSION = f"""
WITH {PAIRS_CTE}
SELECT submission_id, target, {_CONFUSION_COUNTS_SQL}, (tp + tn) / count(*) AS accuracy, {_CLASSIFICATION_METRICS_SQL}
FROM flag_pairs GROUP BY submission_id, target
"""

FORECAST_CLASS_REPORT = f"""
WITH {PAIRS_CTE}, classes AS (
    SELECT submission_id, target, class::VARCHAR AS entry, count_if(label = class)::BIGINT AS support,
           coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((predicted = label)::INT) AS accuracy
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM flag_pairs)
    GROUP BY submission_id, target, class
)
FROM classes
UNION ALL SELECT submission_id, target, 'macro', sum(support)::BIGINT,
                 avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY submission_id, target
UNION ALL SELECT submission_id, target, 'weighted', sum(support)::BIGINT,
                 {format_each("sum({0} * support) / sum(support)", ['"precision"', "recall", "f1"])}, max(accuracy)
FROM classes GROUP BY submission_id, target
"""

FORECAST_LOG_LOSS = f"""
WITH {PAIRS_CTE}, losses AS (
    SELECT *, -ln(greatest(if(label = 1, score, 1 - score), exp(-100))) AS loss
    FROM flag_pairs WHERE score BETWEEN 0 AND 1
)
SELECT submission_id, target, count(*) AS n_pairs, avg(loss) AS log_loss,
       sum(1 - label) / nullif(sum(label), 0) AS positive_weight,
       (sum(loss * (1 - label)) + positive_weight * sum(loss * label)) / n_pairs AS weighted_loss
FROM losses GROUP BY submission_id, target
"""

FORECAST_BATCH_SUMMARY = f"""
WITH {PAIRS_CTE}, scored AS (
    SELECT submission_id, target, batch_no, count(*) AS n, {_CONFUSION_COUNTS_SQL}, {_CLASSIFICATION_METRICS_SQL}
    FROM (SELECT *, (row_number() OVER (PARTITION BY submission_id, target ORDER BY pid) - 1) // 256 AS batch_no
          FROM flag_pairs)
    GROUP BY submission_id, target, ROLLUP (batch_no)
)
SELECT submission_id, target, max(n) AS n_pairs, count(batch_no) AS n_batches,
       sum(f1 * n) FILTER (batch_no >= 0) / max(n) AS batch_f1,
       sum(f1 * n) FILTER (batch_no < 10) / sum(n) FILTER (batch_no < 10) AS first_ten_f1,
       max(f1) FILTER (batch_no IS NULL) AS whole_f1
FROM scored GROUP BY submission_id, target
"""

_SCORE_PARTS_CTE = f"""
{_TARGET_METRICS_CTE}, parts AS (
    SELECT submission_id,
           if(count_if(target IN {LAB_TARGETS}) = 10, avg(quality) FILTER (target IN {LAB_TARGETS}), NULL) AS lab_auc,
           max(quality) FILTER (target = 'label_sepsis') AS sepsis_auc,
           if(count_if(target IN {VITAL_TARGETS}) = 4,
              avg(0.5 + 0.5 * greatest(quality, 0)) FILTER (target IN {VITAL_TARGETS}), NULL) AS vitals_score,
           (lab_auc + sepsis_auc + vitals_score) / 3 AS score
    FROM qualities GROUP BY submission_id
)"""

SUBMISSION_SCORE = f"""
WITH {PAIRS_CTE}, {_SCORE_PARTS_CTE}
FROM (SELECT submission_id, count(DISTINCT patient_labels.pid) AS patients
      FROM patient_forecasts LEFT JOIN patient_labels USING (pid) GROUP BY submission_id)
LEFT JOIN parts USING (submission_id)
"""

SUBMISSION_SELF_CHECK = f"""
WITH {_CELLS_CTE}, usable AS (
    SELECT * REPLACE (if(isfinite(score), score, NULL) AS score) FROM cells
)
SELECT submission_id, target, count(*) AS n_rows, count(*) - count(score) AS n_gaps,
       if(target IN {BINARY_TARGETS}, count(*) FILTER (score < 0 OR score > 1), NULL) AS n_out_of_range,
       if(target IN {BINARY_TARGETS}, count(*) FILTER (score <= 0.5), NULL) AS n_negative,
       if(target IN {BINARY_TARGETS}, count(*) FILTER (score > 0.5), NULL) AS n_positive,
       CASE WHEN count(score) = 0 THEN 'empty' WHEN count(DISTINCT score) = 1 THEN 'constant'
            WHEN n_negative * n_positive = 0 THEN 'one_sided' WHEN n_gaps > 0 THEN 'gaps'
            WHEN n_out_of_range > 0 THEN 'out_of_range' ELSE 'ok' END AS verdict
FROM usable GROUP BY submission_id, target
"""

SUBMISSION_VALIDATION = f"""
WITH {PAIRS_CTE}, coverage AS (
    SELECT submission_id, count(*) AS n_rows, count(*) - count(DISTINCT pid) AS n_repeats,
           count(DISTINCT patient_labels.pid) AS n_matched, count(DISTINCT pid) - n_matched AS n_unknown,
           (SELECT count(*) FROM patient_labels) - n_matched AS n_missing
    FROM patient_forecasts LEFT JOIN patient_labels USING (pid) GROUP BY submission_id
), faults AS (
    SELECT submission_id, count(*) FILTER (isfinite(score) IS NOT TRUE) AS n_gaps,
           count(*) FILTER (target IN {BINARY_TARGETS} AND isfinite(score) AND score NOT BETWEEN 0 AND 1) AS n_out_of_range
    FROM cells GROUP BY submission_id
)
SELECT *, n_repeats + n_unknown + n_missing + n_gaps + n_out_of_range = 0 AS valid
FROM coverage JOIN faults USING (submission_id)
"""

BEST_FORECAST_ASSEMBLY = f"""
WITH {PAIRS_CTE}, {_TARGET_METRICS_CTE}, winners AS (
    SELECT target, first(submission_id ORDER BY round(quality, 12) DESC, submission_id) AS winner
    FROM qualities GROUP BY target
)
SELECT pid, {format_each("max(score) FILTER (target = '{0}' AND submission_id = winner AND isfinite(score)) AS {0}", TARGETS)},
       (SELECT [{format_each("max(best.winner) FILTER (best.target = '{0}')", TARGETS)}] FROM winners best) AS winners
FROM cells LEFT JOIN winners USING (target) GROUP BY pid
"""
