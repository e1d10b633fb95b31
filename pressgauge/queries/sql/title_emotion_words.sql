SELECT news_id, CAST(place - 1 AS INTEGER) AS pos, word, sentiment
FROM title_terms JOIN emotion_set USING (word)
WHERE interested = 'Yes'
