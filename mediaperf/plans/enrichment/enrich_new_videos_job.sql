WITH newest AS (
    SELECT * FROM items
    WHERE video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM video_docs WHERE id = video_id)
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, file_id DESC, item_index DESC) = 1
)
SELECT video_id, file_id, n.image_url,
    CASE WHEN n.image_url IS NULL THEN 'no_url' WHEN f.image_url IS NULL THEN 'not_fetched'
        WHEN response_id IS NULL THEN 'not_annotated' ELSE 'enriched' END AS outcome,
    response_id, labels, num_faces
FROM newest n
LEFT JOIN fetched f ON n.image_url = f.image_url
LEFT JOIN good_analyses a ON f.image_url = a.image_url
