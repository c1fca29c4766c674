SELECT _id, id,
    snippet.publishedAt AS snippet_publishedat,
    snippet.channelId AS snippet_channelid,
    snippet.title AS snippet_title,
    snippet.description AS snippet_description,
    to_json(snippet.tags)::VARCHAR AS snippet_tags,
    snippet.categoryId AS snippet_categoryid,
    snippet.thumbnails.medium.url AS snippet_thumbnails_medium_url,
    snippet.thumbnails.medium.width::DOUBLE AS snippet_thumbnails_medium_width,
    snippet.thumbnails.medium.height::DOUBLE AS snippet_thumbnails_medium_height,
    snippet.thumbnails.high.url AS snippet_thumbnails_high_url,
    snippet.thumbnails.high.width::DOUBLE AS snippet_thumbnails_high_width,
    snippet.thumbnails.high.height::DOUBLE AS snippet_thumbnails_high_height,
    status.madeForKids AS status_madeforkids,
    statistics.viewCount AS statistics_viewcount,
    statistics.likeCount AS statistics_likecount,
    statistics.commentCount AS statistics_commentcount,
    to_json(analysis.labels)::VARCHAR AS analysis_labels,
    analysis.text AS analysis_text,
    analysis.num_faces::DOUBLE AS analysis_num_faces,
    to_json(analysis.dominant_colors)::VARCHAR AS analysis_dominant_colors
FROM video_docs
