WITH differences AS (
    SELECT channel_id, label, count(*) FILTER (has_label) AS n_with,
        avg(y) FILTER (has_label) - avg(y) FILTER (NOT has_label) AS difference
    FROM (
        SELECT channel_id, label, ln(1 + views) AS y, coalesce(list_contains(clean_labels, label), false) AS has_label
        FROM (SELECT DISTINCT channel_id, label FROM counted_labels) JOIN counted USING (channel_id)
    ) GROUP BY ALL
)
SELECT label, count(*) AS n_channels, sum(n_with)::BIGINT AS n_docs,
    exp(sum(n_with * difference) / sum(n_with)) AS view_factor
FROM differences WHERE difference IS NOT NULL GROUP BY label
