WITH colored AS (
    SELECT views, greatest(c.red, c.green, c.blue) AS high, least(c.red, c.green, c.blue) AS low
    FROM (SELECT views, analysis.dominant_colors[1] AS c FROM counted)
    WHERE c.red BETWEEN 0 AND 255 AND c.green BETWEEN 0 AND 255 AND c.blue BETWEEN 0 AND 255
)
SELECT if(high = 0, 0, least(floor(4 * (high - low) / high), 3))::INT AS saturation_band,
    floor(high / 64)::INT AS brightness_band, count(*) AS n_docs, avg(views) AS mean_views,
    avg(views) / (SELECT nullif(avg(views), 0) FROM colored) AS lift
FROM colored GROUP BY 1, 2
