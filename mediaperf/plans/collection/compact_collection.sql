SELECT max(_id) AS _id, id AS video_id, arg_max_null(statistics.viewCount, d._id) AS view_count, count(*) AS n_loads,
    min(d._id) AS first_id, count(DISTINCT (snippet, status, statistics, analysis)) AS n_versions
FROM video_docs d
GROUP BY id, CASE WHEN id IS NULL THEN d._id END
