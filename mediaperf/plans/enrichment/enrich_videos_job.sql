SELECT file_id, item_index, video_id, view_text AS view_count, labels, overlay_text, num_faces, dominant_colors
FROM items JOIN fetched USING (image_url) JOIN latest_analyses USING (image_url)
