SELECT CAST(published_at AS DATE) AS day, sentiment AS category,
    count(*) AS n_tags, count(DISTINCT news_id) AS n_articles
FROM emotion_tags
WHERE published_at IS NOT NULL
GROUP BY ALL
