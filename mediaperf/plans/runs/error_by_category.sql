SELECT model, nullif(nullif(category_id, 'nan'), 'None') AS category_id, count(*) AS n_predictions, avg(miss) AS bias,
    avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse, avg((miss > 0)::INT) AS over_share
FROM usable_predictions LEFT JOIN metadata USING (_id)
GROUP BY 1, 2
