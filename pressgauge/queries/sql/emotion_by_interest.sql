SELECT sentiment AS category,
    count(*) FILTER (interested = 'No')
        / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE interested = 'No') AS mean_no,
    count(*) FILTER (interested = 'Yes')
        / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE interested = 'Yes') AS mean_yes
FROM emotion_tags
GROUP BY sentiment
