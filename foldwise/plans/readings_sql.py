"""DuckDB reference queries used to test the hourly readings jobs."""

from collections.abc import Sequence

from foldwise.plans.readings import TREND_SIGNALS
from foldwise.sources.schemas import SIGNALS, TARGETS, VITALS


def format_each(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


# Readings with non-finite values as null, the same data unpivoted by signal, and per-patient signal means.
READINGS_CTE = f"""
hours AS (
    SELECT line_no, split, pid, row_number() OVER (PARTITION BY split, pid ORDER BY hour_no, line_no) - 1 AS step,
           {format_each("if(isfinite({0}), {0}, NULL) AS {0}", SIGNALS)}
    FROM patient_hours
), cells AS (
    FROM hours UNPIVOT INCLUDE NULLS (value FOR signal IN ({", ".join(SIGNALS)}))
), means AS (
    SELECT split, pid, signal, list_position({list(SIGNALS)}, signal) AS signal_no, avg(value) AS value
    FROM cells GROUP BY ALL
)"""

_STAY_WINDOWS = """
stay AS (PARTITION BY split, pid, signal ORDER BY step),
so_far AS (stay ROWS UNBOUNDED PRECEDING),
from_here AS (stay ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

FILLED_CTE = f"""
filled AS (
    SELECT *, filled - lag(filled) OVER (PARTITION BY split, pid, signal ORDER BY step) AS change
    FROM (
        SELECT *, last_value(value IGNORE NULLS) OVER so_far AS carried,
               coalesce(carried, first_value(value IGNORE NULLS) OVER from_here) AS filled
        FROM cells WHERE signal IN {TREND_SIGNALS} WINDOW {_STAY_WINDOWS}
    )
)"""

_CORRELATIONS_CTE = """
correlations AS (
    SELECT a.signal AS signal_a, b.signal AS signal_b, a.signal_no, count(a.value + b.value) AS n_patients,
           if(max(a.value + 0 * b.value) - min(a.value + 0 * b.value) >= 1e-9
              AND max(b.value + 0 * a.value) - min(b.value + 0 * a.value) >= 1e-9,
              corr(a.value, b.value), NULL) AS correlation
    FROM means a JOIN means b USING (split, pid)
    WHERE split = 'train' AND a.signal_no < b.signal_no
    GROUP BY ALL
)"""

PATIENT_INPUT_ORDER = """
SELECT *, row_number() OVER (PARTITION BY split ORDER BY first_line_no) - 1 AS input_place,
       row_number() OVER (PARTITION BY split ORDER BY pid) - 1 AS sorted_place
FROM (SELECT split, pid, count(*) AS n_rows, min(line_no) AS first_line_no FROM patient_hours GROUP BY ALL)
"""

PATIENT_FILLED_SERIES = f"""
WITH {READINGS_CTE}, {FILLED_CTE}
SELECT line_no, split, pid, step,
       {format_each(f"list({{0}} ORDER BY list_position({list(TREND_SIGNALS)}, signal)) AS {{0}}", ["carried", "filled", "change"])}
FROM filled GROUP BY ALL
"""

PATIENT_INTERPOLATED_SERIES = f"""
WITH {READINGS_CTE}, bracketed AS (
    SELECT *, last_value(value IGNORE NULLS) OVER so_far AS y0, first_value(value IGNORE NULLS) OVER from_here AS y1,
           max(if(value IS NULL, NULL, step)) OVER so_far AS x0, min(if(value IS NULL, NULL, step)) OVER from_here AS x1
    FROM cells WHERE signal IN {VITALS} WINDOW {_STAY_WINDOWS}
), interpolated AS (
    SELECT *, CASE WHEN least(step - x0, x1 - step) > 12 THEN NULL
                   WHEN x0 < x1 THEN y0 + (y1 - y0) * (step - x0) / (x1 - x0)
                   ELSE coalesce(y0, y1) END AS y
    FROM bracketed
)
SELECT line_no, split, pid, step, {format_each("max(y) FILTER (signal = '{0}') AS {0}", VITALS)} FROM interpolated GROUP BY ALL
"""

MEDIAN_IMPUTED_VITALS = f"""
WITH {READINGS_CTE}, with_medians AS (
    SELECT *, {format_each("(SELECT median(known.{0}) FROM hours known WHERE known.split = 'train') AS median_{0}", VITALS)}
    FROM hours
)
SELECT line_no, split, {format_each("if(median_{0} IS NULL, NULL, coalesce({0}, median_{0})) AS {0}", VITALS)},
       {format_each("(with_medians.{0} IS NULL)::INT", VITALS, " + ")} AS n_gaps
FROM with_medians
"""

SIGNAL_PROFILE = f"""
WITH {READINGS_CTE}, profile AS (
    SELECT split, level, signal, count(*) AS n_units, count(value) AS n_present, n_present / n_units AS availability,
           avg(value) AS mean, var_samp(value) AS variance, stddev_samp(value) AS deviation
    FROM (SELECT split, 'row' AS level, signal, value FROM cells
          UNION ALL SELECT split, 'patient', signal, value FROM means)
    GROUP BY split, level, signal
)
SELECT *, bool_or(split = 'train' AND availability > if(level = 'row', 0.75, 0.3))
              OVER (PARTITION BY level, signal) AS kept
FROM profile
"""

SIGNAL_CORRELATIONS = f"WITH {READINGS_CTE}, {_CORRELATIONS_CTE} SELECT * EXCLUDE (signal_no) FROM correlations"

FEATURE_SCREENING = f"""
WITH {READINGS_CTE}, {_CORRELATIONS_CTE}, stats AS (
    SELECT signal, count(value) / count(*) AS availability, var_samp(value) AS variance
    FROM means WHERE split = 'train' GROUP BY ALL
), partners AS (
    SELECT signal_b AS signal, arg_min(signal_a, signal_no) AS partner
    FROM correlations JOIN stats ON stats.signal = signal_a
    WHERE availability > 0.1 AND correlation > 0.6 GROUP BY signal_b
)
SELECT signal, availability, variance,
       CASE WHEN availability <= 0.1 THEN 'rare' WHEN partner IS NOT NULL THEN 'correlated'
            WHEN variance > 1 THEN 'kept' ELSE 'flat' END AS verdict,
       if(verdict = 'correlated', partner, NULL) AS correlated_with
FROM stats LEFT JOIN partners USING (signal)
"""

PATIENT_TRAINING_TABLE = f"""
WITH {READINGS_CTE}
SELECT pid, n_rows, features, [{format_each("try_cast(trunc({0}) AS BIGINT)", TARGETS)}] AS targets
FROM (SELECT pid, count(*) AS n_rows, [{format_each("avg({0})", SIGNALS)}] AS features
      FROM hours WHERE split = 'train' GROUP BY pid)
JOIN patient_labels USING (pid)
"""
