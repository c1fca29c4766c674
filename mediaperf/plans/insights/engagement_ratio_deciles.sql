SELECT ratio_name, decile, count(*) AS n_docs, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
    avg(views) AS mean_views, sum(numerator) / sum(views) AS pooled_ratio
FROM (
    SELECT *, numerator / views AS ratio,
        (10 * (rank() OVER (kind ORDER BY numerator / views) - 1) // count(*) OVER kind + 1)::INT AS decile
    FROM (
        SELECT 'like_view_ratio' AS ratio_name, likes AS numerator, views FROM docs
        UNION ALL
        SELECT 'comment_view_ratio', comments, views FROM docs
    ) WHERE views > 0 AND numerator >= 0
    WINDOW kind AS (PARTITION BY ratio_name)
) GROUP BY ALL
