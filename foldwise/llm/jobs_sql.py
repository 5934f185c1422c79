"""DuckDB reference queries for the jobs that can be fully expressed in SQL. Tests compare job output against them."""

EMBEDDING_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, min([floor(64 * x::DOUBLE) FOR x IN embedding]) AS steps
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

LINE_REPORT = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS MATERIALIZED (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), judged AS (
    SELECT key, key != '' AND count(DISTINCT row_no) >= 10 AS goes FROM keyed GROUP BY key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN judged USING (key)
GROUP BY row_no, doc_id
"""


def build_variant_report_sql(occurrences_sql: str) -> str:
    """Build the variant report query from a query returning one `word` row per occurrence.

    Words at edit distance 1 are found by joining on single-character deletions.
    """
    return f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences_sql}) WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), cuts AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word != b.word
    UNION SELECT cuts.word, words.word FROM cuts JOIN words ON rest = words.word
    UNION SELECT words.word, cuts.word FROM cuts JOIN words ON rest = words.word
), forms AS MATERIALIZED (
    SELECT w.word, w.n, count(o.word) AS n_near, max(o.n) FILTER (o.n >= 5 * w.n) AS form_n,
           first(o.word ORDER BY o.n DESC, o.word) FILTER (o.n >= 5 * w.n) AS form
    FROM words w LEFT JOIN near ON near.word = w.word LEFT JOIN words o ON o.word = near.other
    GROUP BY w.word, w.n
), trails AS (
    SELECT word, word AS root, form AS next FROM forms
    UNION ALL SELECT trails.word, forms.word, forms.form FROM trails JOIN forms ON forms.word = trails.next
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN trails USING (word) WHERE next IS NULL
"""


WORD_OCCURRENCES = """
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\u00c0-\u00ff]+')),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents
"""
VARIANT_REPORT = build_variant_report_sql(WORD_OCCURRENCES)
