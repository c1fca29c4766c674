WITH RECURSIVE nodes AS (
    SELECT object_id, record_index, NULL::VARCHAR AS field_path, item AS node FROM records
    UNION ALL
    SELECT object_id, record_index, concat_ws('.', field_path, name), node -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT')
), leaves AS (
    SELECT DISTINCT object_id, record_index, field_path,
        CASE coalesce(json_type(node), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM nodes WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)
SELECT field_path, kind AS json_type, count(*) AS n_records, count(*) / (SELECT count(*) FROM records) AS record_share,
    count(nullif(kind, 'null')) OVER (PARTITION BY field_path) > 1 AS is_mixed
FROM leaves GROUP BY field_path, kind
