SELECT news_id, CAST(place - 1 AS INTEGER) AS pos, word
FROM title_terms
WHERE interested = 'Yes' AND NOT regexp_full_match(word, '[0-9]+')
