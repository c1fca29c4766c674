SELECT video_id,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(*) FILTER (event_type = 'like') AS like_count,
    count(*) FILTER (event_type = 'comment') AS comment_count,
    if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
    if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio,
    max(event_time) AS last_event_time
FROM unique_events WHERE video_id IS NOT NULL GROUP BY video_id
