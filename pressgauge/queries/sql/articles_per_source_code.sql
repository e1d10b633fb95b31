SELECT source_id, count(*) AS n FROM news_articles GROUP BY source_id
