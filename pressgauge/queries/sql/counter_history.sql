SELECT news_id, collected_at, COLUMNS('^engagement_')
FROM (SELECT * FROM news_articles UNION ALL BY NAME SELECT * FROM article_refreshes)
