SELECT _id, strict_labels IS NOT NULL AS is_parsed,
    coalesce(@positive(strict_labels), 0)::INT AS n_positive,
    coalesce(@negative(strict_labels), 0)::INT AS n_negative,
    @sentiment(strict_labels) AS sentiment_score
FROM vision
