SELECT news_id,
    count(*) FILTER (sentiment = 'negative') AS negative, count(*) FILTER (sentiment = 'positive') AS positive,
    positive - negative AS diff, title
FROM title_terms JOIN polarity_set USING (word) JOIN labelled USING (news_id)
WHERE labelled.interested = 'Yes'
GROUP BY news_id, title
