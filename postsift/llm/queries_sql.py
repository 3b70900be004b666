"""Simple DuckDB SQL reference implementations of selected corpus queries.

Intended for tests on small tables with unique, non-null ids.
"""

import string

_ASCII_LOWER_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), digests AS (
    SELECT *, sha1(payload) AS digits, min(page_id) OVER (PARTITION BY payload) AS original FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr(
            '{string.ascii_uppercase}234567',
            1 + ((('0x' || substr(digits, 1 + place // 8 * 10, 10))::BIGINT >> (35 - place % 8 * 5)) & 31),
            1
        )
        FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    url
FROM digests
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

WORDS_OUTSIDE_REPEATS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), passages AS (
    SELECT *, CASE WHEN place + 34 <= size THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) AS copies FROM passages
), marked AS (
    SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SIMILARITY_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER_ARGS}), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
