"""DuckDB reference queries used to test the triplet jobs that have exact results."""

from foldwise.plans.class_vectors_sql import REDUCED_VECTORS_CTE, VALID_VECTORS_CTE

TOKENS_CTE = r"""
tokens AS (SELECT line_no, split, regexp_extract_all(line, '[^ \t\r\n\f\v]+') AS ids FROM triplet_lines)"""

# `items` is a (network, photo_id, vector) table. Outer joins stop DuckDB from self-joining it on network first.
_VECTOR_LOOKUP_CTE = """
looked_up AS (
    SELECT asked.network, line_no, split, a.vector AS a, b.vector AS b, c.vector AS c
    FROM (SELECT *, unnest(['net_a', 'net_b', 'net_c']) AS network FROM tokens WHERE len(ids) = 3) asked
    LEFT JOIN {items} a ON a.photo_id = ids[1] AND a.network = asked.network
    LEFT JOIN {items} b ON b.photo_id = ids[2] AND b.network = asked.network
    LEFT JOIN {items} c ON c.photo_id = ids[3] AND c.network = asked.network
    WHERE list_count([a.photo_id, b.photo_id, c.photo_id]) = 3
)"""

_DISTANCES_CTE = f"""
{TOKENS_CTE}, {VALID_VECTORS_CTE}, items AS (SELECT network, photo_id, {{vector}} AS vector FROM sound),
{_VECTOR_LOOKUP_CTE.format(items="items")}, measured AS (
    SELECT network, line_no, split, list_distance(a, b) ** 2 AS dist_ab, list_distance(a, c) ** 2 AS dist_ac
    FROM looked_up
)"""
NORMALIZED_DISTANCES_CTE = _DISTANCES_CTE.format(
    vector="[p / sqrt(greatest(squares, 1e-12)) FOR p IN exact]"
)

_MIRRORED_CTE = f"""
{TOKENS_CTE}, {VALID_VECTORS_CTE}, {REDUCED_VECTORS_CTE}, {_VECTOR_LOOKUP_CTE.format(items="reduced")}, mirrored AS (
    SELECT network, line_no, false AS swapped, split, if(split = 'train', 1, NULL) AS label, a, b, c FROM looked_up
    UNION ALL SELECT network, line_no, true, split, 0, a, c, b FROM looked_up WHERE split = 'train'
)"""

TRIPLET_FILE_INGEST = f"""
WITH {TOKENS_CTE}, judged AS (
    SELECT line_no, split, row_number() OVER (PARTITION BY split ORDER BY line_no) - 1 AS place,
           if(len(ids) = 3 AND regexp_full_match(array_to_string(ids, ''), '[0-9]+'), ids, NULL) AS numbers
    FROM tokens
)
SELECT line_no, split, place, numbers IS NOT NULL AS well_formed, numbers[1] AS a, numbers[2] AS b, numbers[3] AS c,
       ['food/' || lpad(number, greatest(5, length(number))::INT, '0') || '.jpg' FOR number IN numbers] AS paths
FROM judged
"""

TRIPLET_DISTANCE_VERDICTS = f"""
WITH {_DISTANCES_CTE.format(vector="exact")} SELECT *, (dist_ac >= dist_ab)::INT AS verdict FROM measured
"""

TRIPLET_LOSS_REPORT = f"""
WITH {NORMALIZED_DISTANCES_CTE}, means AS (
    SELECT network, count(*) AS n_triplets, avg((round(dist_ac, 9) >= round(dist_ab, 9))::INT) AS accuracy,
           avg(ln(1 + exp(0.2 + dist_ab - dist_ac))) AS softplus_squared_margin,
           avg(ln(1 + exp(dist_ab - dist_ac))) AS softplus_squared,
           avg(ln(1 + exp(0.1 + sqrt(dist_ab) - sqrt(dist_ac)))) AS softplus_plain,
           avg(greatest(0, sqrt(dist_ab) - sqrt(dist_ac))) AS hinge_plain
    FROM measured WHERE split = 'train' GROUP BY network
)
SELECT network, kind, n_triplets, loss, accuracy
FROM means UNPIVOT (loss FOR kind IN (softplus_squared_margin, softplus_squared, softplus_plain, hinge_plain))
"""

TRIPLET_INTERLEAVED_FEATURES = f"""
WITH {_MIRRORED_CTE.format(factor=0.2)}
SELECT line_no, swapped, split, label, flatten([[v[1], v[2], v[3]] FOR v IN list_zip(a, b, c)]) AS features
FROM mirrored WHERE network = 'net_a'
"""

TRIPLET_THREE_NETWORK_FEATURES = f"""
WITH {_MIRRORED_CTE.format(factor=4)}
SELECT line_no, swapped, split, label, flatten(list(a || b || c ORDER BY network)) AS features
FROM mirrored GROUP BY ALL HAVING count(*) = 3
"""
