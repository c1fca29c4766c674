WITH counts AS (
    SELECT list_transform([view_count, like_count, comment_count], lambda cell: CASE
        WHEN regexp_full_match(lower(cell), ' *([+-]?([0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?|inf|infinity)|nan) *')
        THEN TRY_CAST(cell AS DOUBLE) END) AS n
    FROM metadata JOIN vision USING (_id)
), cells AS (
    SELECT unnest(range(6)) AS place,
        unnest([n[1], 0, n[2], n[3], if(n[1] > 0, n[2] / n[1], 0), if(n[1] > 0, n[3] / n[1], 0)]) AS x
    FROM counts
), names AS (
    SELECT unnest(range(6)) AS place, unnest([
        'view_count', 'sentiment_score', 'like_count', 'comment_count', 'like_view_ratio', 'comment_view_ratio'
    ]) AS feature
)
SELECT feature, count(cells.place) AS n_rows, count(cells.place) - count(x) AS n_null,
    count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite
FROM names LEFT JOIN cells ON names.place = cells.place GROUP BY feature
