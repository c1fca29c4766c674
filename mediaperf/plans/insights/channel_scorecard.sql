SELECT channel_id, count(*) AS n_videos, sum(view_count) AS total_views,
    if(total_views > 0, sum(like_count) / total_views, 0) AS like_view_ratio,
    if(total_views > 0, sum(comment_count) / total_views, 0) AS comment_view_ratio,
    avg((sentiment > 0)::INT) AS positive_share, avg((sentiment < 0)::INT) AS negative_share,
    first(id ORDER BY view_count DESC, id) AS top_video_id
FROM videos JOIN features USING (_id, id) GROUP BY channel_id
