SELECT batch_id, run_id, model, coalesce(n_used, 0) AS n_used, n_rows - coalesce(u.n_used, 0) AS n_skipped, rmse, mae, r2
FROM (SELECT batch_id, run_id, model, count(DISTINCT _id) AS n_rows FROM run_predictions GROUP BY ALL)
LEFT JOIN (
    SELECT batch_id, run_id, model, count(*) AS n_used, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae,
        CASE WHEN min(view_count) < max(view_count) THEN 1 - avg(miss ** 2) / var_pop(view_count) END AS r2
    FROM usable_predictions GROUP BY ALL
) u USING (batch_id, run_id, model)
