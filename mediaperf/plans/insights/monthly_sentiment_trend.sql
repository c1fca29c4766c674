SELECT publish_month, sentiment_group, count(*) AS n_docs,
    count(*) / sum(count(*)) OVER (PARTITION BY publish_month) AS month_share, avg(views) AS mean_views
FROM (
    SELECT *, try_strptime(snippet.publishedAt, '%Y-%m-%dT%H:%M:%SZ') AS published,
        CASE WHEN strftime(published, '%Y-%m-%dT%H:%M:%SZ') = snippet.publishedAt AND year(published) > 0
            THEN strftime(published, '%Y-%m') END AS publish_month
    FROM counted
) GROUP BY publish_month, sentiment_group
