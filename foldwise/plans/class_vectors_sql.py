"""DuckDB reference queries that the tests use to verify the class probability jobs."""

VALID_VECTORS_CTE = """
sound AS (
    SELECT network, photo_id, probs, probs::DOUBLE[] AS exact, list_sum([p * p FOR p IN exact]) AS squares
    FROM photo_classes WHERE len(probs) = 1000 AND len([p FOR p IN probs IF isfinite(p)]) = 1000
)"""

# `factor` is the number of standard deviations by which a class's mean must exceed the network's average.
REDUCED_VECTORS_CTE = """
class_means AS (
    SELECT network, class_no, avg(p) AS mean
    FROM (SELECT network, unnest(exact) AS p, unnest(range(1, 1001))::INT AS class_no FROM sound) GROUP BY ALL
), common AS (
    SELECT network, coalesce(list(class_no ORDER BY class_no) FILTER (mean > threshold), []) AS classes
    FROM (SELECT *, avg(mean) OVER net + {factor} * stddev_samp(mean) OVER net AS threshold FROM class_means
          WINDOW net AS (PARTITION BY network))
    GROUP BY network
), reduced AS (
    SELECT network, photo_id, classes, list_select(probs, classes) AS vector FROM sound JOIN common USING (network)
)"""

CLASS_VECTOR_CSV_EXCHANGE = f"WITH {VALID_VECTORS_CTE} SELECT network, photo_id, probs, list_sum(exact) AS total FROM sound"

CLASS_VECTOR_NORMS = f"""
WITH {VALID_VECTORS_CTE}
SELECT network, photo_id, sqrt(squares) AS length, [p / sqrt(greatest(squares, 1e-12)) FOR p IN exact]::FLOAT[] AS unit,
       [(p - mean) / sqrt(variance + 1e-5) FOR p IN exact]::FLOAT[] AS centred
FROM (SELECT *, list_avg(exact) AS mean, list_var_pop(exact) AS variance FROM sound)
"""

PHOTO_TOP_CLASS = f"""
WITH {VALID_VECTORS_CTE}
SELECT network, photo_id, class_no, class_name, probability
FROM (SELECT *, list_max(probs) AS probability, list_position(probs, probability) AS class_no FROM sound)
LEFT JOIN backbone_units ON layer = 'top' AND unit_no = class_no
"""

CLASS_MEAN_REDUCTION = f"""
WITH {VALID_VECTORS_CTE}, {REDUCED_VECTORS_CTE.format(factor=0.2)} SELECT network, photo_id, classes, vector AS reduced FROM reduced
"""
