"""Brute-force DuckDB reference queries used to test the patient feature jobs."""

from foldwise.plans.readings import TREND_SIGNALS
from foldwise.plans.readings_sql import FILLED_CTE, READINGS_CTE

# Per-patient summary features before imputation.
RAW_FEATURES_CTE = f"""{READINGS_CTE}, {FILLED_CTE}, raws AS (
    SELECT split, pid, signal AS feature, value AS raw FROM means WHERE signal NOT IN {TREND_SIGNALS}
    UNION ALL SELECT split, pid, signal, avg(filled) FROM filled GROUP BY ALL
    UNION ALL SELECT split, pid, 'gradient_' || signal, avg(change) FROM filled GROUP BY ALL
)"""

PATIENT_SUMMARY_FEATURES = f"""
WITH {RAW_FEATURES_CTE}, centred AS (
    SELECT *, avg(raw) FILTER (split = 'train') OVER (PARTITION BY feature) AS mean, coalesce(raw - mean, 0) AS excess
    FROM raws
), spread AS (
    SELECT *, stddev_pop(excess) FILTER (split = 'train') OVER (PARTITION BY feature) AS deviation FROM centred
)
SELECT split, pid, feature, raw, excess / if(deviation < 1e-9, 1, deviation) AS value FROM spread WHERE mean IS NOT NULL
"""

_DONORS_CTE = """
kept AS (
    SELECT signal, avg(value) AS mean, stddev_pop(value) AS deviation FROM means WHERE split = 'train'
    GROUP BY signal HAVING count(value) / count(*) > 0.3
), scaled AS (
    SELECT split, pid, signal, value, (value - mean) / if(deviation < 1e-9, 1, deviation) AS z
    FROM means JOIN kept USING (signal)
), known AS (
    SELECT pid AS donor_pid, signal, value AS donor_value, z AS donor_z
    FROM scaled WHERE split = 'train' AND z IS NOT NULL
), compared AS (
    SELECT split, pid, donor_pid, avg((z - donor_z) * (z - donor_z)) AS nearness
    FROM scaled JOIN known USING (signal) WHERE z IS NOT NULL GROUP BY ALL
), donors AS (
    SELECT *,
           row_number() OVER (PARTITION BY split, pid, signal ORDER BY round(nearness, 9), donor_pid)::INT AS donor_no
    FROM scaled JOIN compared USING (split, pid) JOIN known USING (donor_pid, signal)
    WHERE z IS NULL QUALIFY donor_no <= 3
)"""

PATIENT_DONORS = f"""
WITH {READINGS_CTE}, {_DONORS_CTE}
SELECT split, pid, signal, donor_no, donor_pid, sqrt((SELECT count(*) FROM kept) * nearness) AS distance, donor_value
FROM donors
"""

PATIENT_KNN_FEATURES = f"""
WITH {READINGS_CTE}, {_DONORS_CTE}
SELECT split, pid, signal, coalesce(z, donated, 0) AS value, z IS NULL AS imputed
FROM scaled
LEFT JOIN (SELECT split, pid, signal, avg(donor_z) AS donated FROM donors GROUP BY ALL) USING (split, pid, signal)
"""
