SELECT *,
    if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
    if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio
FROM (
    SELECT _id,
        coalesce(@finite(view_count), 0) AS view_count,
        coalesce(@finite(like_count), 0) AS like_count,
        coalesce(@finite(comment_count), 0) AS comment_count,
        @sentiment(strict_labels) AS sentiment_score
    FROM metadata JOIN vision USING (_id)
)
