SELECT file_id, elements IS NULL AS is_rejected,
    count(item_index) - count(i.image_url) AS n_no_url,
    count(i.image_url) - count(f.image_url) AS n_not_fetched,
    count(f.image_url) - count(response_id) AS n_not_annotated,
    count(response_id) AS n_enriched,
    coalesce(sum(len(labels)), 0)::BIGINT AS n_labels,
    coalesce(sum(num_faces), 0)::BIGINT AS n_faces
FROM listings
LEFT JOIN items i USING (file_id)
LEFT JOIN fetched f ON i.image_url = f.image_url
LEFT JOIN latest_analyses a ON f.image_url = a.image_url
GROUP BY 1, 2
