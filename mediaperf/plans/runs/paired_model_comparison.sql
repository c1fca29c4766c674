SELECT batch_id, run_a, run_b, count(*) AS n_docs, count(*) FILTER (d < 0) AS wins_a, count(*) FILTER (d > 0) AS wins_b,
    avg(d) AS mean_diff, CASE WHEN min(d) < max(d) THEN avg(d) * sqrt(count(*)) / stddev_samp(d) END AS t_value
FROM (
    SELECT batch_id, a.run_id AS run_a, b.run_id AS run_b, abs(a.miss) - abs(b.miss) AS d
    FROM usable_predictions a JOIN usable_predictions b USING (batch_id, _id)
    WHERE a.run_id < b.run_id
) GROUP BY ALL
