SELECT news_id, source_name, top_article, interested, content AS text FROM labelled WHERE content IS NOT NULL
