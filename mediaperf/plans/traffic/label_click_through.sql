SELECT label, n_impressions, n_clicks, n_clicks / n_impressions AS ctr,
    n_clicks / n_impressions / (
        SELECT nullif(count(*) FILTER (event_type = 'click'), 0) / count(*) FILTER (event_type = 'impression')
        FROM unique_events
    ) AS lift
FROM (
    SELECT label, count(*) FILTER (event_type = 'impression') AS n_impressions,
        count(*) FILTER (event_type = 'click') AS n_clicks
    FROM (SELECT event_type, unnest(@clean(labels)) AS label FROM shown_events) GROUP BY label
) WHERE n_impressions > 0
