SELECT news_id, category, coalesce(n, 0) AS score
FROM (
    SELECT news_id, unnest([
        'anger', 'anticipation', 'disgust', 'fear', 'joy', 'negative', 'positive', 'sadness', 'surprise', 'trust'
    ]) AS category
    FROM emotion_tags
    GROUP BY news_id
) LEFT JOIN (
    SELECT news_id, sentiment AS category, count(*) AS n FROM emotion_tags GROUP BY ALL
) USING (news_id, category)
