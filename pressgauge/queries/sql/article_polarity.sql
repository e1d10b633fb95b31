SELECT scores.*, source_name, top_article, interested, content AS text FROM scores JOIN labelled USING (news_id)
