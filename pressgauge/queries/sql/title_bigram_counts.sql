SELECT ngram, count(*) AS n FROM engaged_pairs GROUP BY ngram
