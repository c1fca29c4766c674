SELECT _id,
    nullif(nullif(video_id, 'nan'), 'None') AS video_id,
    nullif(nullif(title, 'nan'), 'None') AS title,
    CASE made_for_kids WHEN 'True' THEN true WHEN 'False' THEN false END AS made_for_kids,
    @finite(view_count) AS view_count,
    @finite(like_count) AS like_count,
    @finite(comment_count) AS comment_count,
    nullif(nullif(overlay_text, 'nan'), 'None') AS overlay_text,
    CASE WHEN num_faces BETWEEN 0 AND 2147483647 AND num_faces = floor(num_faces)
        THEN TRY_CAST(num_faces AS INT) END AS num_faces,
    labels,
    CASE WHEN json_type(colors) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(colors, '$[*]'))
        THEN from_json(colors, '[{"red": "DOUBLE", "green": "DOUBLE", "blue": "DOUBLE"}]') END AS dominant_colors
FROM metadata FULL JOIN (SELECT *, TRY_CAST(colors_json AS JSON) AS colors FROM vision) USING (_id)
