SELECT ngram, count(*) AS n FROM engaged_pairs GROUP BY ngram QUALIFY rank() OVER (ORDER BY n DESC) <= 50
