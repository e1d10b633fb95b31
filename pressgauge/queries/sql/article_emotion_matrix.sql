SELECT *
FROM (SELECT news_id, sentiment FROM emotion_tags) PIVOT (
    count(*) FOR sentiment IN (
        'anger', 'anticipation', 'disgust', 'fear', 'joy', 'negative', 'positive', 'sadness', 'surprise', 'trust'
    )
)
WHERE anger + anticipation + disgust + fear + joy + negative + positive + sadness + surprise + trust > 0
