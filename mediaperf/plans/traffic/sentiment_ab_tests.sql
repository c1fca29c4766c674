WITH arms AS (
    SELECT video_id, variant_id, @sentiment(analysis.labels) AS score, shown, clicked
    FROM thumbnail_variants
    JOIN (
        SELECT variant_id, count(*) FILTER (event_type = 'impression') AS shown,
            count(*) FILTER (event_type = 'click') AS clicked
        FROM unique_events GROUP BY ALL
    ) USING (variant_id)
    WHERE analysis.labels IS NOT NULL AND shown > 0
), tests AS (
    SELECT video_id, h.variant_id AS high_variant, l.variant_id AS low_variant, h.shown AS high_impressions,
        l.shown AS low_impressions, h.clicked / h.shown AS high_ctr, l.clicked / l.shown AS low_ctr,
        (h.clicked + l.clicked) / (h.shown + l.shown) AS r
    FROM (SELECT DISTINCT ON (video_id) * FROM arms ORDER BY score DESC, variant_id) h
    JOIN (SELECT DISTINCT ON (video_id) * FROM arms ORDER BY score, variant_id) l USING (video_id)
    WHERE h.score <> l.score
)
SELECT * EXCLUDE (r), CASE WHEN r > 0 AND r < 1
    THEN (high_ctr - low_ctr) / sqrt(r * (1 - r) * (1 / high_impressions + 1 / low_impressions)) END AS z_value
FROM tests
