SELECT sentiment AS category,
    count(*) FILTER (top_article = 'Yes')
        / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE top_article = 'Yes') AS mean_yes,
    count(*) FILTER (top_article = 'No')
        / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE top_article = 'No') AS mean_no
FROM emotion_tags
GROUP BY sentiment
