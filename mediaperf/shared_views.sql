WITH docs AS (
    SELECT *,
        snippet.channelId AS channel_id,
        snippet.categoryId AS category_id,
        @finite(statistics.viewCount) AS views,
        @finite(statistics.likeCount) AS likes,
        @finite(statistics.commentCount) AS comments,
        @sentiment(analysis.labels) AS sentiment,
        CASE WHEN sentiment > 0 THEN 'high' WHEN sentiment < 0 THEN 'low' ELSE 'neutral' END AS sentiment_group,
        @clean(analysis.labels) AS clean_labels
    FROM video_docs
), counted AS (
    SELECT * FROM docs WHERE views >= 0
), counted_labels AS (
    SELECT _id, channel_id, category_id, views, unnest(clean_labels) AS label FROM counted
), videos AS (
    SELECT * FROM docs WHERE id IS NOT NULL QUALIFY _id = max(_id) OVER (PARTITION BY id)
), features AS (
    SELECT _id, id,
        coalesce(views, 0) AS view_count,
        coalesce(likes, 0) AS like_count,
        coalesce(comments, 0) AS comment_count,
        sentiment AS sentiment_score,
        if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
        if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio
    FROM docs
), listings AS (
    SELECT file_id, fetched_at, body, TRY_CAST(body AS JSON) AS parsed,
        CASE WHEN json_type(parsed, '$.items') = 'ARRAY' THEN json_extract(parsed, '$.items[*]') END AS elements
    FROM api_envelopes
), items AS (
    SELECT file_id, fetched_at, item_index, item,
        item ->> '$.id' AS video_id,
        item ->> '$.snippet.thumbnails.high.url' AS image_url,
        item ->> '$.statistics.viewCount' AS view_text,
        item ->> '$.statistics.likeCount' AS like_text,
        item ->> '$.statistics.commentCount' AS comment_text
    FROM (SELECT *, unnest(elements) AS item, (generate_subscripts(elements, 1) - 1)::INT AS item_index FROM listings)
), uploads AS (
    SELECT object_id, uploaded_at, TRY_CAST(body AS JSON) AS parsed,
        if(json_type(parsed) = 'ARRAY', json_extract(parsed, '$[*]'), [parsed]) AS elements
    FROM upload_objects
), records AS (
    SELECT object_id, uploaded_at, record_index, item,
        item ->> '$.id' AS video_id,
        item ->> '$.snippet.channelId' AS channel_id,
        item ->> '$.snippet.title' AS title,
        item ->> '$.statistics.viewCount' AS view_text,
        item ->> '$.statistics.likeCount' AS like_text,
        item ->> '$.statistics.commentCount' AS comment_text,
        (item -> '$.analysis.labels')::VARCHAR[] AS labels
    FROM (SELECT *, unnest(elements) AS item, (generate_subscripts(elements, 1) - 1)::INT AS record_index FROM uploads)
    WHERE json_type(item) = 'OBJECT'
), fetched AS (
    SELECT DISTINCT image_url FROM thumbnail_fetches WHERE content IS NOT NULL
), analyses AS (
    SELECT image_url, response_id, service_error IS NOT NULL AS is_error,
        coalesce(list_transform(label_annotations, lambda a: a.description), []) AS labels,
        if(len(text_annotations) > 0, text_annotations[1].description, 'No text detected') AS overlay_text,
        coalesce(len(face_annotations), 0)::INT AS num_faces,
        coalesce(list_transform(image_properties_annotation.dominant_colors.colors[1:3], lambda c: {
            'red': coalesce(c.color.red, 0), 'green': coalesce(c.color.green, 0), 'blue': coalesce(c.color.blue, 0)
        }), []) AS dominant_colors
    FROM annotation_responses
), latest_analyses AS (
    SELECT * FROM analyses QUALIFY response_id = max(response_id) OVER (PARTITION BY image_url)
), good_analyses AS (
    SELECT * FROM analyses WHERE NOT is_error QUALIFY response_id = max(response_id) OVER (PARTITION BY image_url)
), metadata AS (
    SELECT DISTINCT * FROM flat_metadata
), vision AS (
    SELECT *, CASE WHEN list_count(labels) = len(labels) THEN labels END AS strict_labels
    FROM (
        SELECT *, TRY_CAST(labels_json AS JSON) AS parsed,
            CASE WHEN json_type(parsed) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(parsed, '$[*]'))
                THEN TRY_CAST(parsed AS VARCHAR[]) END AS labels
        FROM (SELECT DISTINCT * FROM flat_vision)
    )
), unique_events AS (
    SELECT DISTINCT * FROM engagement_events
), shown_events AS (
    SELECT e.*,
        if(e.variant_id IS NULL, d.analysis.labels, v.analysis.labels) AS labels,
        if(e.variant_id IS NULL, d.id IS NOT NULL, v.variant_id IS NOT NULL) AS is_known
    FROM unique_events e
    LEFT JOIN thumbnail_variants v ON e.variant_id = v.variant_id
    LEFT JOIN videos d ON e.video_id = d.id
), usable_predictions AS (
    SELECT DISTINCT *, prediction - view_count AS miss
    FROM run_predictions WHERE isfinite(view_count) AND isfinite(prediction)
), entries AS (
    SELECT *, @finite(entry_value) AS number
    FROM (SELECT DISTINCT * FROM run_log)
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY batch_id, run_id, model, kind, entry_name)
)
