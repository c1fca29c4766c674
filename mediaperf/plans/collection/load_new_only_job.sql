SELECT video_id, object_id, record_index, title, view_text AS view_count, labels
FROM records
WHERE video_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM video_docs WHERE id = video_id)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY uploaded_at, object_id, record_index) = 1
