WITH publishers AS (
    SELECT source_name, count(title) AS titles, any_value(source_name_as_words) AS words
    FROM split_texts
    GROUP BY source_name
),
name_pairs AS (
    SELECT source_name, titles, word || ' ' || lead(word) OVER (PARTITION BY source_name ORDER BY place) AS ngram
    FROM (SELECT *, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM publishers)
    ANTI JOIN stop_set USING (word)
)
SELECT source_name, ngram, count(DISTINCT news_id) AS n_titles, n_titles / max(titles) AS title_share
FROM title_pairs JOIN name_pairs USING (source_name, ngram)
GROUP BY source_name, ngram
