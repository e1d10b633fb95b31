SELECT ngram, count(*) AS n, 180 * n / max(n) OVER () AS weight
FROM engaged_pairs
GROUP BY ngram
QUALIFY rank() OVER (ORDER BY n DESC) <= 50
