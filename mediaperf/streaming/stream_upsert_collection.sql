SELECT video_id, object_id, uploaded_at, view_text AS view_count, labels, count(*) OVER video AS n_records,
    min(uploaded_at) OVER video AS first_uploaded_at
FROM records WHERE video_id IS NOT NULL
WINDOW video AS (PARTITION BY video_id)
QUALIFY row_number() OVER (video ORDER BY uploaded_at DESC, object_id DESC, record_index DESC) = 1
