SELECT file_id, item_index, video_id,
    coalesce(@finite(view_text), 0) AS view_count,
    coalesce(@finite(like_text), 0) AS like_count,
    coalesce(@finite(comment_text), 0) AS comment_count,
    @sentiment(labels) AS sentiment_score,
    if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
    if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio
FROM items JOIN fetched USING (image_url) JOIN latest_analyses USING (image_url)
