WITH newest AS (
    SELECT video_id, make_timestamp(epoch_us(uploaded_at))::DATE AS snapshot_date,
        @finite(view_text) AS views, @finite(like_text) AS likes, @finite(comment_text) AS comments,
        @sentiment(labels) AS sentiment_score
    FROM records WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY video_id, snapshot_date ORDER BY uploaded_at DESC, object_id DESC, record_index DESC) = 1
)
SELECT video_id, snapshot_date,
    coalesce(views, 0) AS view_count, coalesce(likes, 0) AS like_count, coalesce(comments, 0) AS comment_count,
    sentiment_score,
    if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
    if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio,
    lag(snapshot_date) OVER by_day AS previous_date,
    (views - lag(views) OVER by_day) / (snapshot_date - previous_date) AS views_per_day
FROM newest
WINDOW by_day AS (PARTITION BY video_id ORDER BY snapshot_date)
