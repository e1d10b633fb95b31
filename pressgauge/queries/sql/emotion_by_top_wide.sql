SELECT *
FROM (
    SELECT unnest(['mean_yes', 'mean_no']) AS series, sentiment, unnest([
        count(*) FILTER (top_article = 'Yes')
            / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE top_article = 'Yes'),
        count(*) FILTER (top_article = 'No')
            / (SELECT nullif(count(DISTINCT news_id), 0) FROM emotion_tags WHERE top_article = 'No')
    ]) AS mean
    FROM emotion_tags
    GROUP BY sentiment
) PIVOT (
    max(mean) FOR sentiment IN (
        'anger', 'anticipation', 'disgust', 'fear', 'joy', 'negative', 'positive', 'sadness', 'surprise', 'trust'
    )
)
