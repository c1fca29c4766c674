"""Reference implementations of corpus queries in DuckDB SQL, used by the tests to verify results."""

REPEATED_PHRASE_REMOVAL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS phrase
    FROM words
), judged AS (
    SELECT doc_id, position, word,
        position + 19 <= n_words AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, position) > 1 AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BOILERPLATE_REMOVAL = r"""
WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM pages
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS n_pages FROM trimmed
), judged AS (
    SELECT doc_id, position, line, content <> '' AND n_pages >= 5 AND n_pages / site_pages > 0.02 AS is_boilerplate
    FROM counted
)
SELECT doc_id, source, count(line) AS n_lines, count(line) FILTER (is_boilerplate) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), '')
    END AS text
FROM pages LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""
