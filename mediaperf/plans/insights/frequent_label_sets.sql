WITH RECURSIVE occurrences AS (
    SELECT _id, views, [label] AS labels FROM counted_labels
    UNION ALL
    SELECT _id, o.views, list_append(o.labels, label)
    FROM occurrences o JOIN counted_labels USING (_id)
    WHERE label > o.labels[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY o.labels, label) >= greatest(200 * 5, (SELECT count(*) FROM counted))
)
SELECT labels, count(*) AS n_docs, avg(views) AS mean_views, avg(views) / (SELECT nullif(avg(views), 0) FROM counted) AS lift
FROM occurrences WHERE len(labels) >= 2 GROUP BY labels
