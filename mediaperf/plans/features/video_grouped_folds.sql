SELECT _id, group_key, if(h % 100 < 80, 'train', 'test') AS split, CASE WHEN h % 100 < 80 THEN (h % 3)::INT END AS fold
FROM (SELECT _id, coalesce(id, _id) AS group_key, ('0x' || md5(group_key)[1:8])::BIGINT AS h FROM video_docs)
