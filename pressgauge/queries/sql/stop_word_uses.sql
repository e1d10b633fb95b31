SELECT word, count(news_id) AS n_uses
FROM stop_set LEFT JOIN content_words USING (word)
GROUP BY ALL
