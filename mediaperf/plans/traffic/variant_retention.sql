SELECT variant_id, v.video_id,
    count(*) FILTER (event_type = 'impression') AS n_impressions,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(*) FILTER (event_type = 'view') AS n_views,
    n_clicks / nullif(n_impressions, 0) AS ctr,
    median(watch) AS median_watch,
    coalesce(sum(watch), 0) / nullif(n_impressions, 0) AS watch_per_impression
FROM thumbnail_variants v
LEFT JOIN (
    SELECT *, CASE WHEN event_type = 'view' AND isfinite(watch_seconds) AND watch_seconds >= 0 THEN watch_seconds END AS watch
    FROM unique_events
) USING (variant_id)
GROUP BY variant_id, v.video_id
