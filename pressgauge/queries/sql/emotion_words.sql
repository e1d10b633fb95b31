SELECT news_id, top_article, interested, pos, word, sentiment FROM emotion_tags
