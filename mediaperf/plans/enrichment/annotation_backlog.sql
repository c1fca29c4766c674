WITH listed AS (
    SELECT image_url, count(*) AS n_items, count(DISTINCT video_id) AS n_videos, min(fetched_at) AS waiting_since
    FROM items WHERE image_url IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, CASE WHEN image_url NOT IN (SELECT image_url FROM fetched) THEN 'fetch'
        WHEN image_url NOT IN (SELECT image_url FROM good_analyses) THEN 'annotate' END AS next_step
    FROM listed
)
SELECT image_url, next_step, n_items, n_videos, waiting_since,
    if(next_step = 'fetch',
        (SELECT count(*) FROM thumbnail_fetches f WHERE f.image_url = s.image_url),
        (SELECT count(*) FROM annotation_responses r WHERE r.image_url = s.image_url)) AS n_tries
FROM steps s WHERE next_step IS NOT NULL
