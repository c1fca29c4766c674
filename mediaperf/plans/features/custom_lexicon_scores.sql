WITH labels AS (
    SELECT _id, unnest(analysis.labels) AS label, generate_subscripts(analysis.labels, 1) AS place
    FROM video_docs WHERE list_count(analysis.labels) = len(analysis.labels)
), hits AS (
    SELECT DISTINCT _id, place, lexicon, polarity
    FROM labels JOIN lexicon_terms ON contains(lower(label), lower(trim(term, ' ')))
    WHERE trim(term, ' ') <> '' AND polarity IN (1, -1)
)
SELECT _id, lexicon, (count(*) FILTER (polarity = 1))::INT AS n_positive,
    (count(*) FILTER (polarity = -1))::INT AS n_negative, avg(polarity) AS score
FROM hits GROUP BY _id, lexicon
