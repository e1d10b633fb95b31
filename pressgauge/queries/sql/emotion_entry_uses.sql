SELECT word, sentiment, count(news_id) AS n_uses
FROM emotion_set ANTI JOIN stop_set USING (word) LEFT JOIN content_words USING (word)
GROUP BY ALL
