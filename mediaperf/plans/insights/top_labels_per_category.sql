SELECT category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY mean_views DESC, n_docs DESC, label))::INT AS label_rank,
    label, n_docs, mean_views,
    mean_views / (SELECT nullif(avg(views), 0) FROM counted c WHERE c.category_id IS NOT DISTINCT FROM l.category_id) AS lift
FROM (SELECT category_id, label, count(*) AS n_docs, avg(views) AS mean_views FROM counted_labels GROUP BY ALL) l
WHERE n_docs >= 5
QUALIFY label_rank <= 10
