SELECT label, count(*) AS n_docs, avg(views) AS mean_views, median(views) AS median_views,
    avg(views) / (SELECT nullif(avg(views), 0) FROM counted) AS lift
FROM counted_labels GROUP BY label
