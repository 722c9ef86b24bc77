"""DuckDB reference implementations of the queries in this package that can be expressed in plain SQL."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
places AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT n, place, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places),
phrases AS (
    SELECT n, place, unnest((SELECT list(DISTINCT width) FROM windows)) AS width, words FROM ahead),
hits AS (
    SELECT n, item_id::VARCHAR AS item, unnest(range(place, place + w.width)) AS hit
    FROM phrases p JOIN windows w ON p.width = w.width AND array_to_string(p.words[1:p.width], ' ') = w.phrase),
found AS (SELECT n, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item))) AS items FROM hits GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, found.n IS NOT NULL AS contaminated
FROM docs LEFT JOIN found ON docs.n = found.n
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS MATERIALIZED (SELECT row_number() OVER () AS n, doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
places AS (SELECT n, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS MATERIALIZED (
    SELECT DISTINCT n, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM places WINDOW w AS (PARTITION BY n ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
pairs AS (SELECT a.n, b.n AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT p.n, other FROM pairs p JOIN sizes a ON a.n = p.n JOIN sizes b ON b.n = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached(n, id) AS (SELECT n, doc_id FROM docs UNION SELECT other, id FROM reached JOIN links USING (n)),
classes AS (SELECT n, min(id) AS component_id FROM reached GROUP BY n)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN classes USING (n) LEFT JOIN sizes USING (n)
"""
