WITH uploaded AS (
    SELECT coalesce(@finite(view_text), 0) AS view_count,
        coalesce(@finite(like_text), 0) AS like_count,
        coalesce(@finite(comment_text), 0) AS comment_count,
        @sentiment(labels) AS sentiment_score,
        if(view_count > 0, like_count / view_count, 0) AS like_view_ratio,
        if(view_count > 0, comment_count / view_count, 0) AS comment_view_ratio
    FROM records
), both_sides AS (
    SELECT * EXCLUDE (_id, id), false AS is_new FROM features UNION ALL BY NAME SELECT *, true AS is_new FROM uploaded
), bands AS (
    SELECT feature, count_if(NOT is_new) AS a, count_if(is_new) AS b,
        sum(x) FILTER (NOT is_new) AS sum_a, sum(x) FILTER (is_new) AS sum_b
    FROM both_sides UNPIVOT (
        x FOR feature IN (view_count, sentiment_score, like_count, comment_count, like_view_ratio, comment_view_ratio))
    GROUP BY feature, sign(x), round(log2(nullif(abs(x), 0)))
), shares AS (
    SELECT *, (2 * a + 1) / sum(2 * a + 1) OVER f AS p, (2 * b + 1) / sum(2 * b + 1) OVER f AS q
    FROM bands WINDOW f AS (PARTITION BY feature)
)
SELECT feature, sum(a)::BIGINT AS n_trained, sum(b)::BIGINT AS n_new,
    sum(sum_a) / n_trained AS mean_trained, sum(sum_b) / n_new AS mean_new,
    CASE WHEN n_trained > 0 AND n_new > 0 THEN sum((q - p) * ln(q / p)) END AS stability_index
FROM shares GROUP BY feature
