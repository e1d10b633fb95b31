SELECT source_name, word, count(*) AS n,
    CAST(rank() OVER (PARTITION BY source_name ORDER BY n DESC) AS INTEGER) AS word_rank,
    n / sum(n) OVER (PARTITION BY word) AS share_of_word
FROM title_terms
WHERE interested = 'Yes' AND NOT regexp_full_match(word, '[0-9]+')
GROUP BY source_name, word
QUALIFY word_rank <= 20
