WITH arms AS (
    SELECT v.video_id, count(e.event_id) AS shown, avg(count(e.event_id)) OVER (PARTITION BY v.video_id) AS expected
    FROM thumbnail_variants v LEFT JOIN unique_events e ON e.variant_id = v.variant_id AND e.event_type = 'impression'
    GROUP BY v.video_id, v.variant_id
)
SELECT video_id, count(*) AS n_variants, sum(shown)::BIGINT AS n_impressions, max(shown) / sum(shown) AS top_share,
    sum((shown - expected) ^ 2 / expected) AS chi_square,
    (cbrt(chi_square / (n_variants - 1)) - 1 + 2 / (9 * (n_variants - 1))) / sqrt(2 / (9 * (n_variants - 1))) > 3.09
        AS is_uneven
FROM arms WHERE expected > 0 GROUP BY video_id HAVING n_variants > 1
