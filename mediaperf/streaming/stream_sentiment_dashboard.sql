SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date,
    CASE WHEN NOT is_known THEN 'unknown' WHEN score > 0 THEN 'high' WHEN score < 0 THEN 'low'
        ELSE 'neutral' END AS sentiment_group,
    count(*) FILTER (event_type = 'impression') AS n_impressions,
    count(*) FILTER (event_type = 'click') AS n_clicks,
    count(*) FILTER (event_type = 'view') AS n_views,
    n_clicks / nullif(n_impressions, 0) AS ctr
FROM (SELECT *, @sentiment(labels) AS score FROM shown_events)
WHERE event_time IS NOT NULL GROUP BY 1, 2
