SELECT _id, sentiment AS sentiment_score,
    coalesce(len(analysis.labels), 0)::INT AS n_labels,
    coalesce(analysis.num_faces, 0) AS num_faces,
    coalesce(length(nullif(analysis.text, 'No text detected')), 0)::INT AS text_length,
    brightness, saturation
FROM docs
LEFT JOIN (
    SELECT _id, avg(high / 255) AS brightness, avg(if(high = 0, 0, (high - low) / high)) AS saturation
    FROM (
        SELECT _id, greatest(c.red, c.green, c.blue) AS high, least(c.red, c.green, c.blue) AS low
        FROM (SELECT _id, unnest(analysis.dominant_colors) AS c FROM video_docs)
        WHERE c.red IS NOT NULL AND c.green IS NOT NULL AND c.blue IS NOT NULL
    ) GROUP BY _id
) USING (_id)
