SELECT coalesce(faces, 'all') AS face_group, coalesce(words, 'all') AS text_group, count(*) AS n_docs,
    avg(views) AS mean_views, avg(views) / (SELECT nullif(avg(views), 0) FROM counted) AS lift
FROM (
    SELECT views,
        CASE WHEN analysis.num_faces IN (0, 1, 2) THEN analysis.num_faces::VARCHAR
            WHEN analysis.num_faces > 2 THEN '3+' ELSE 'unknown' END AS faces,
        CASE WHEN analysis.text IS NULL THEN 'unknown'
            WHEN analysis.text IN ('', 'No text detected') THEN 'none' ELSE 'text' END AS words
    FROM counted
) GROUP BY CUBE (faces, words) HAVING count(*) > 0
