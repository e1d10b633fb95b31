SELECT news_id, pos, word FROM content_terms
