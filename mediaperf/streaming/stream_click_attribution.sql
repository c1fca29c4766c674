SELECT c.event_id AS click_id, c.video_id, c.viewer_id, i.event_id AS impression_id, i.variant_id,
    (epoch_us(c.event_time) - epoch_us(i.event_time)) / 1e6 AS delay_seconds
FROM unique_events c
LEFT JOIN unique_events i ON i.event_type = 'impression' AND i.viewer_id = c.viewer_id AND i.video_id = c.video_id
    AND epoch_us(c.event_time) - epoch_us(i.event_time) BETWEEN 0 AND 600000000
WHERE c.event_type = 'click' AND c.viewer_id IS NOT NULL AND c.video_id IS NOT NULL AND c.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY i.event_time DESC, i.event_id DESC) = 1
