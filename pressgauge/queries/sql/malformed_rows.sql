SELECT *, CASE WHEN source_name IS NULL THEN 'missing_source' ELSE 'junk_source' END AS reason
FROM news_articles
WHERE source_name IS NULL OR source_name = '460.0'
