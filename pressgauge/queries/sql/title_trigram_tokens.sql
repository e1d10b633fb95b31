SELECT news_id, CAST(row_number() OVER title - 1 AS INTEGER) AS pos,
    word || ' ' || lead(word) OVER title || ' ' || lead(word, 2) OVER title AS ngram
FROM title_terms
WHERE interested = 'Yes'
WINDOW title AS (PARTITION BY news_id ORDER BY place)
QUALIFY ngram IS NOT NULL
