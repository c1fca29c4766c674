SELECT file_id,
    CASE WHEN parsed IS NULL THEN 'unreadable' WHEN elements IS NULL THEN 'no_items'
        WHEN len(elements) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
    coalesce(n_items, 0) AS n_items,
    coalesce(n_videos, 0) AS n_videos,
    coalesce(n_items - n_urls, 0) AS n_without_url,
    coalesce(n_items - n_views, 0) AS n_without_views,
    CASE WHEN body IS NOT NULL THEN min(file_id) OVER (PARTITION BY body) END AS first_copy_id
FROM listings
LEFT JOIN (
    SELECT file_id, count(*) AS n_items, count(DISTINCT video_id) AS n_videos, count(image_url) AS n_urls,
        count(view_text) AS n_views
    FROM items GROUP BY ALL
) USING (file_id)
