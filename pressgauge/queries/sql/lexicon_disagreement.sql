WITH valued AS (
    SELECT news_id, word,
        ((word, 'positive') IN (FROM polarity_set))::INTEGER - ((word, 'negative') IN (FROM polarity_set))::INTEGER
            AS polarity_value,
        ((word, 'positive') IN (FROM emotion_set))::INTEGER - ((word, 'negative') IN (FROM emotion_set))::INTEGER
            AS emotion_value
    FROM content_terms
),
weighed AS (
    SELECT *, sum(polarity_value) OVER (PARTITION BY news_id) AS diff,
        sum(emotion_value - polarity_value) OVER (PARTITION BY news_id, word) AS shift
    FROM valued
)
SELECT word, polarity_value, emotion_value, count(*) AS n, count(DISTINCT news_id) AS n_articles,
    sum(emotion_value - polarity_value)::BIGINT AS gap,
    count(DISTINCT news_id) FILTER (sign(diff) <> sign(diff + shift)) AS n_tipped
FROM weighed
WHERE polarity_value <> emotion_value
GROUP BY ALL
