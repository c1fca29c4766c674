WITH sides AS (
    SELECT sentiment_group, count(*) AS n, avg(views) AS m, var_samp(views) AS v FROM counted GROUP BY ALL
)
SELECT group_a, group_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, a.m AS mean_a, b.m AS mean_b,
    a.v AS var_a, b.v AS var_b,
    CASE WHEN a.v + b.v > 0 THEN (a.m - b.m) / sqrt(a.v / a.n + b.v / b.n) END AS t_value,
    CASE WHEN a.v + b.v > 0
        THEN (a.v / a.n + b.v / b.n) ** 2 / ((a.v / a.n) ** 2 / (a.n - 1) + (b.v / b.n) ** 2 / (b.n - 1)) END AS dof
FROM (VALUES ('high', 'low'), ('high', 'neutral'), ('neutral', 'low')) pairs (group_a, group_b)
LEFT JOIN sides a ON a.sentiment_group = group_a
LEFT JOIN sides b ON b.sentiment_group = group_b
