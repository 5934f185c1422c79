"""DuckDB reference queries that give tests the expected final state of each stream once all rows have arrived."""

from foldwise.plans.forecasts_sql import PAIRS_CTE
from foldwise.plans.patient_features import SUMMARY_FEATURES
from foldwise.plans.patient_features_sql import RAW_FEATURES_CTE
from foldwise.plans.readings import TREND_SIGNALS
from foldwise.plans.readings_sql import READINGS_CTE, format_each
from foldwise.plans.triplets_sql import NORMALIZED_DISTANCES_CTE
from foldwise.sources.schemas import BINARY_TARGETS

PATIENT_SUMMARY = f"""
WITH {READINGS_CTE}
SELECT split, pid, signal, count(*) AS n_rows, count(value) AS n_present, avg(value) AS mean,
       arg_min(value, step) AS earliest, arg_max(value, step) AS latest,
       (latest - earliest) / nullif(n_rows - 1, 0) AS gradient
FROM cells WHERE signal IN {TREND_SIGNALS} GROUP BY split, pid, signal
"""

PATIENT_FEATURES = f"""
WITH {RAW_FEATURES_CTE}
SELECT split, pid, n_rows, {format_each("max(raw) FILTER (feature = '{0}') AS {0}", SUMMARY_FEATURES)}
FROM raws JOIN (SELECT split, pid, count(*) AS n_rows FROM hours GROUP BY ALL) USING (split, pid)
GROUP BY split, pid, n_rows
"""

FORECAST_MONITOR = f"""
WITH {PAIRS_CTE}
SELECT submission_id, target, count(*) AS n_pairs, avg((score - label) ** 2) AS mse,
       if(target IN {BINARY_TARGETS}, avg(((score > 0.5)::INT = label)::INT), NULL) AS accuracy
FROM pairs GROUP BY submission_id, target
"""

TRIPLET_VERDICTS = f"""
WITH {NORMALIZED_DISTANCES_CTE}
SELECT line_no,
       CASE WHEN dist_ab IS NOT NULL THEN 'ok' WHEN len(ids) = 3 THEN 'unknown_photo' ELSE 'malformed' END AS status,
       (round(dist_ac, 9) >= round(dist_ab, 9))::INT AS verdict
FROM tokens LEFT JOIN (FROM measured WHERE network = 'net_a') USING (line_no, split)
WHERE split = 'test'
"""
