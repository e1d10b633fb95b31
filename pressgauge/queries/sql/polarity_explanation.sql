SELECT news_id, pos, word, sentiment
FROM polarity_tags JOIN scores USING (news_id)
WHERE diff = (SELECT min(diff) FROM scores)
