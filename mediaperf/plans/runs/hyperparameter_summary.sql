SELECT model, entry_name AS param_name, entry_value AS param_value, count(*) AS n_runs,
    count(*) / sum(count(*)) OVER (PARTITION BY model, entry_name) AS run_share,
    count(r2) AS n_scored, avg(r2) AS mean_r2, max(r2) AS best_r2
FROM entries
LEFT JOIN (
    SELECT batch_id, run_id, model, number AS r2 FROM entries WHERE kind = 'metric' AND entry_name = 'r2'
) USING (batch_id, run_id, model)
WHERE kind = 'param'
GROUP BY model, entry_name, entry_value
