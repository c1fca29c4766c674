WITH cells AS (
    SELECT column_name, cell, lower(trim(cell, ' ')) AS word, @finite(cell) AS number
    FROM metadata UNPIVOT INCLUDE NULLS (cell FOR column_name IN (view_count, like_count, comment_count))
)
SELECT column_name,
    CASE WHEN cell IS NULL THEN 'null' WHEN word IN ('', 'nan', 'none') THEN 'placeholder'
        WHEN regexp_full_match(word, '[+-]?(inf|infinity)') THEN 'infinite'
        WHEN number < 0 THEN 'negative' WHEN number = 0 THEN 'zero' WHEN number > 0 THEN 'positive'
        ELSE 'malformed' END AS value_class,
    count(*) AS n_docs, count(*) / (SELECT count(*) FROM metadata) AS doc_share, min(cell) AS example
FROM cells GROUP BY 1, 2
