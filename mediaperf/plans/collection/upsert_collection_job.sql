SELECT video_id, if(video_id IN (SELECT id FROM videos), 'updated', 'inserted') AS outcome, object_id, title,
    view_text AS view_count, like_text AS like_count, labels
FROM records WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY uploaded_at DESC, object_id DESC, record_index DESC) = 1
UNION ALL
SELECT id, 'kept', NULL, snippet.title, statistics.viewCount, statistics.likeCount, analysis.labels
FROM videos WHERE NOT EXISTS (SELECT 1 FROM records WHERE video_id = id)
