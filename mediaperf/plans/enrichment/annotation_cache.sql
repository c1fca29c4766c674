SELECT image_url, n_responses, n_errors, response_id, labels, overlay_text, num_faces, dominant_colors
FROM (SELECT image_url, count(*) AS n_responses, count(*) FILTER (is_error) AS n_errors FROM analyses GROUP BY ALL)
LEFT JOIN good_analyses USING (image_url)
