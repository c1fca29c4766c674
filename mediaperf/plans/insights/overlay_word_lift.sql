WITH worded AS (
    SELECT views, list_distinct(regexp_extract_all(lower(analysis.text), '[\pL\p{Nd}]+')) AS words
    FROM counted WHERE analysis.text <> 'No text detected'
)
SELECT word, count(*) AS n_docs, avg(views) AS mean_views,
    avg(views) / (SELECT nullif(avg(views), 0) FROM worded WHERE len(words) > 0) AS lift
FROM (SELECT views, unnest(words) AS word FROM worded)
GROUP BY word HAVING count(*) >= 5
