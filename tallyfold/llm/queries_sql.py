"""Brute-force DuckDB reference SQL for the corpus queries that have an exact result."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

# Explode `docs` into one row per word, with its position.
_WORD_POSITIONS_CTE = """placed AS (
    SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS place, unnest(words) AS word
    FROM docs
)"""


def _build_ngram_sql(width: int | str, partition: str = "doc_id") -> str:
    """Build SQL for the space-separated n-gram of `width` words starting at each position."""
    frame = f"ORDER BY place ROWS BETWEEN CURRENT ROW AND ({width} - 1) FOLLOWING"
    return f"string_agg(word, ' ') OVER (PARTITION BY {partition} {frame})"


CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark
),
windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
{_WORD_POSITIONS_CTE},
stretches AS (
    SELECT doc_id, place, width, {_build_ngram_sql("width", "doc_id, width")} AS stretch
    FROM placed, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + w.width)) AS word
    FROM stretches s JOIN windows w ON s.width = w.width AND stretch = array_to_string(passage, ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents
),
{_WORD_POSITIONS_CTE},
sets AS (
    SELECT DISTINCT doc_id, {_build_ngram_sql(5)} AS shingle FROM placed QUALIFY place <= greatest(n - 5, 0)
),
members AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_dot_product(q.vector, c.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

REPEATED_PASSAGE_REPORT = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents
),
{_WORD_POSITIONS_CTE},
windows AS (
    SELECT doc_id, place AS start, {_build_ngram_sql(35)} AS passage FROM placed QUALIFY place + 35 <= n
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
