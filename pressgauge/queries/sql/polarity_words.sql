SELECT news_id, pos, word, sentiment FROM polarity_tags
