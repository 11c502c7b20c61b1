"""Brute-force DuckDB SQL reference implementations of reports in `queries`."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, n_words, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place FROM worded))
    WHERE place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

VECTOR_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS found FROM embeddings
    UNION
    SELECT vec_id, other FROM reached JOIN links ON one = found
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(found) AS component_id, vec_id = min(found) AS kept
FROM reached GROUP BY vec_id
"""

CONTAMINATION_REPORT = f"""
WITH items AS (
    SELECT item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start FROM items)
    WHERE len(words) > 0
), worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), passages AS (
    SELECT doc_id, place, words[1:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
    FROM passages JOIN windows USING (passage)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
"""
