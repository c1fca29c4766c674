WITH scaled AS (
    SELECT _id, feature,
        if(min(x) OVER whole < max(x) OVER whole, (x - avg(x) OVER whole) / stddev_samp(x) OVER whole, 0) AS z
    FROM features
    UNPIVOT (x FOR feature IN (sentiment_score, like_count, comment_count, like_view_ratio, comment_view_ratio))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT _id,
    max(z) FILTER (feature = 'sentiment_score') AS sentiment_score_z,
    max(z) FILTER (feature = 'like_count') AS like_count_z,
    max(z) FILTER (feature = 'comment_count') AS comment_count_z,
    max(z) FILTER (feature = 'like_view_ratio') AS like_view_ratio_z,
    max(z) FILTER (feature = 'comment_view_ratio') AS comment_view_ratio_z
FROM scaled GROUP BY _id
