SELECT batch_id, run_id, model, decile, count(*) AS n_docs, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(view_count) AS mean_views
FROM (
    SELECT *, (10 * (rank() OVER (run ORDER BY prediction) - 1) // count(*) OVER run + 1)::INT AS decile
    FROM usable_predictions WINDOW run AS (PARTITION BY batch_id, run_id, model)
) GROUP BY ALL
