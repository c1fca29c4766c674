WITH RECURSIVE uses AS (
    SELECT _id, label, count(*) OVER (PARTITION BY label) AS n_docs FROM (SELECT _id, unnest(clean_labels) AS label FROM docs)
), links AS (
    SELECT a.label, b.label AS other
    FROM uses a JOIN uses b ON a._id = b._id AND a.label <> b.label
    GROUP BY a.label, b.label, a.n_docs, b.n_docs
    HAVING count(*) >= 2 AND 5 * count(*) >= a.n_docs + b.n_docs - count(*)
), reachable AS (
    SELECT DISTINCT label, label AS other FROM uses
    UNION
    SELECT reachable.label, links.other FROM reachable JOIN links ON reachable.other = links.label
)
SELECT label, n_docs, (SELECT count(*) FROM links WHERE links.label = themes.label) AS n_links, theme, theme_size
FROM (SELECT label, min(other) AS theme, count(*) AS theme_size FROM reachable GROUP BY label) themes
JOIN (SELECT DISTINCT label, n_docs FROM uses) USING (label)
