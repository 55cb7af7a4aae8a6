"""Equivalent DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, digest AS text_sha256
FROM digests WINDOW equal AS (PARTITION BY digest)
"""

BOILERPLATE_FREE_TEXTS = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), boilerplate AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM lines WHERE content <> '')
    GROUP BY content HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(boilerplate.content) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (boilerplate.content IS NULL), '') AS rest
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, source, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

URL_RULE_VERDICTS = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), addresses AS (
    SELECT page_id, part.path AS path,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""
