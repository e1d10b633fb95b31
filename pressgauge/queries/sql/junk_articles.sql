SELECT * FROM news_articles WHERE source_name = '460.0'
