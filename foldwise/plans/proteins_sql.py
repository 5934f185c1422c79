"""DuckDB reference query used to test the one-hot encoding of protein variants."""

PROTEIN_ONE_HOT = """
WITH letters AS (
    SELECT *, substring(seq, site, 1) AS letter
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS site FROM protein_variants WHERE length(seq) = 4)
), vocabulary AS (
    SELECT site, letter, (row_number() OVER (ORDER BY site, unicode(letter)) - 1)::INT AS indicator,
           count(*) / sum(count(*)) OVER (PARTITION BY site) AS p
    FROM letters WHERE split = 'train' AND active IN (0, 1) GROUP BY site, letter
), encoded AS (
    SELECT line_no, list(indicator ORDER BY site) AS hot, (SELECT list(p ORDER BY indicator) FROM vocabulary) AS shares
    FROM letters JOIN vocabulary USING (site, letter) GROUP BY line_no HAVING count(*) = 4
)
SELECT line_no, split,
       CASE WHEN hot IS NOT NULL THEN 'ok' WHEN length(seq) = 4 THEN 'unseen' ELSE 'bad_length' END AS status,
       hot, [if(p = 1, 0, (list_contains(hot, i - 1)::INT - p) / sqrt(p * (1 - p))) FOR p, i IN shares] AS scaled
FROM protein_variants LEFT JOIN encoded USING (line_no)
"""
