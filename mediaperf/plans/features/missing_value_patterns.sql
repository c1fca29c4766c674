SELECT *, count(*) AS n_docs, count(*) / (SELECT count(*) FROM video_docs) AS doc_share
FROM (
    SELECT views IS NULL AS no_views, likes IS NULL AS no_likes, comments IS NULL AS no_comments,
        analysis.labels IS NULL AS no_labels, analysis.text IS NULL AS no_text,
        analysis.num_faces IS NULL AS no_faces, analysis.dominant_colors IS NULL AS no_colors
    FROM docs
) GROUP BY 1, 2, 3, 4, 5, 6, 7
