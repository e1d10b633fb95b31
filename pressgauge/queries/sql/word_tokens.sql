SELECT news_id, source_name, pos, word FROM content_words
