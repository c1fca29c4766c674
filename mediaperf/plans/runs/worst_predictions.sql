SELECT batch_id, run_id, model,
    (row_number() OVER (PARTITION BY batch_id, run_id, model ORDER BY abs(miss) DESC, _id))::INT AS error_rank,
    _id, nullif(nullif(title, 'nan'), 'None') AS title, p.view_count, prediction, abs(miss) AS abs_error
FROM usable_predictions p LEFT JOIN metadata USING (_id)
QUALIFY error_rank <= 5
