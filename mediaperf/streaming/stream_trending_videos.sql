WITH counts AS (
    SELECT to_timestamp(slot * 21600) AS window_start, video_id, count(*) AS n_views
    FROM (
        SELECT video_id, floor(epoch(event_time) / 21600) - unnest([0, 1, 2, 3]) AS slot
        FROM unique_events WHERE event_type = 'view' AND video_id IS NOT NULL AND event_time IS NOT NULL
    ) GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n_views DESC, video_id))::INT AS view_rank,
    video_id, n_views, n_views / sum(n_views) OVER (PARTITION BY window_start) AS view_share
FROM counts QUALIFY view_rank <= 10
