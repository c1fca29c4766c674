WITH arms AS (
    SELECT v.video_id, variant_id, @sentiment(v.analysis.labels) AS score,
        count_if(event_type = 'impression') AS shown, count_if(event_type = 'click') AS clicked
    FROM thumbnail_variants v JOIN unique_events USING (variant_id)
    WHERE v.analysis.labels IS NOT NULL
    GROUP BY ALL HAVING shown > 0
), ranked AS (
    SELECT *, ['low', 'neutral', 'high'][sign(score)::INT + 2] AS side,
        row_number() OVER (PARTITION BY video_id ORDER BY score DESC, variant_id) AS from_top,
        row_number() OVER (PARTITION BY video_id ORDER BY score, variant_id) AS from_bottom
    FROM arms
), tests AS (
    SELECT unnest([h.side || '-' || l.side, 'all']) AS contrast, h.shown + l.shown AS total,
        h.clicked * l.shown / total AS r, l.clicked * h.shown / total AS s,
        (h.clicked + l.clicked) * h.shown * l.shown / total ^ 2 AS p
    FROM ranked h JOIN ranked l USING (video_id)
    WHERE h.from_top = 1 AND l.from_bottom = 1 AND h.score > l.score
)
SELECT contrast, count(*) AS n_tests, sum(total)::BIGINT AS n_impressions,
    sum(r) / nullif(sum(s), 0) AS ctr_ratio,
    ctr_ratio * exp(-1.96 * sqrt(sum(p) / nullif(sum(r) * sum(s), 0))) AS ratio_low,
    ctr_ratio * exp(1.96 * sqrt(sum(p) / nullif(sum(r) * sum(s), 0))) AS ratio_high
FROM tests GROUP BY contrast
