SELECT id AS video_id, channel_id, sentiment AS sentiment_score, views AS view_count, channel_median,
    (row_number() OVER (PARTITION BY channel_id ORDER BY views, id))::INT AS redesign_rank
FROM (
    SELECT *, median(views) OVER (PARTITION BY channel_id) AS channel_median
    FROM videos WHERE channel_id IS NOT NULL AND views >= 0
) WHERE sentiment < 0 AND views < channel_median
