SELECT news_id, source_name, top_article, interested,
    coalesce(words, 0) AS n_words, coalesce(tags, 0) AS n_emotion_tags,
    coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative, diff
FROM labelled
LEFT JOIN (SELECT news_id, count(*) AS words FROM content_terms GROUP BY news_id) USING (news_id)
LEFT JOIN (SELECT news_id, count(*) AS tags FROM emotion_tags GROUP BY news_id) USING (news_id)
LEFT JOIN scores USING (news_id)
WHERE content IS NOT NULL
