SELECT _id, id AS video_id, lag(_id) OVER loads AS previous_id,
    lag(sentiment) OVER loads AS sentiment_before, sentiment AS sentiment_after,
    lag(views) OVER loads AS views_before, views AS views_after
FROM docs
WHERE id IS NOT NULL AND snippet.thumbnails.high.url IS NOT NULL
WINDOW loads AS (PARTITION BY id ORDER BY _id)
QUALIFY snippet.thumbnails.high.url <> lag(snippet.thumbnails.high.url) OVER loads
