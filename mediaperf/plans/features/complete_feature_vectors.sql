SELECT _id, views AS view_count,
    [sentiment, likes, comments, if(views > 0, likes / views, 0), if(views > 0, comments / views, 0)] AS features
FROM docs WHERE views IS NOT NULL AND likes IS NOT NULL AND comments IS NOT NULL
