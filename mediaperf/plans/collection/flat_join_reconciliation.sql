SELECT _id, coalesce(m.n, 0) AS n_metadata, coalesce(v.n, 0) AS n_vision,
    CASE WHEN n_metadata = 0 THEN 'no_metadata' WHEN n_vision = 0 THEN 'no_vision' ELSE 'repeated' END AS problem,
    n_metadata * n_vision AS n_joined
FROM (SELECT _id, count(*) AS n FROM flat_metadata GROUP BY ALL) m
FULL JOIN (SELECT _id, count(*) AS n FROM flat_vision GROUP BY ALL) v USING (_id)
WHERE n_metadata <> 1 OR n_vision <> 1
