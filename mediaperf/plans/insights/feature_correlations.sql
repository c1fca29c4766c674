WITH ranked AS (
    SELECT feature, x, view_count AS y,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS y_rank
    FROM features
    UNPIVOT (x FOR feature IN (sentiment_score, like_count, comment_count, like_view_ratio, comment_view_ratio))
), names AS (
    SELECT unnest(['sentiment_score', 'like_count', 'comment_count', 'like_view_ratio', 'comment_view_ratio']) AS feature
)
SELECT feature, count(x) AS n_docs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM names LEFT JOIN ranked USING (feature) GROUP BY feature
