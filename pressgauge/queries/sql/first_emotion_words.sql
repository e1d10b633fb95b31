SELECT news_id, pos, word, sentiment FROM emotion_tags ORDER BY news_id, pos, sentiment LIMIT 6
