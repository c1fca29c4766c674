WITH attempts AS (
    SELECT *, CASE WHEN contains(image_url, '://')
        THEN lower(split_part(substr(image_url, strpos(image_url, '://') + 3), '/', 1)) END AS host
    FROM thumbnail_fetches
)
SELECT host, failure, http_status, count(*) AS n_attempts, count(DISTINCT image_url) AS n_urls,
    count(DISTINCT image_url) FILTER (image_url NOT IN (SELECT image_url FROM fetched)) AS n_urls_lost,
    count(*) / any_value(on_host) AS attempt_share
FROM (SELECT *, count(*) OVER (PARTITION BY host) AS on_host FROM attempts)
WHERE content IS NULL
GROUP BY host, failure, http_status
