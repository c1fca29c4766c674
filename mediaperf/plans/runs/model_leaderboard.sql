WITH runs AS (
    SELECT batch_id, run_id, model,
        max(number) FILTER (kind = 'metric' AND entry_name = 'rmse') AS rmse,
        max(number) FILTER (kind = 'metric' AND entry_name = 'mae') AS mae,
        max(number) FILTER (kind = 'metric' AND entry_name = 'r2') AS r2,
        count(*) FILTER (kind = 'param') AS n_params
    FROM entries GROUP BY ALL
), starts AS (
    SELECT batch_id, run_id, model, min(entry_id) AS first_id FROM run_log GROUP BY ALL
)
SELECT runs.*,
    CASE WHEN r2 IS NOT NULL
        THEN (row_number() OVER (PARTITION BY batch_id ORDER BY r2 DESC NULLS LAST, first_id))::INT END AS r2_rank,
    coalesce(r2_rank = 1, false) AS is_best
FROM runs JOIN starts USING (batch_id, run_id, model)
