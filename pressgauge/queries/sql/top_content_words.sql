SELECT word, count(*) AS n, 180 * n / max(n) OVER () AS weight
FROM content_terms
GROUP BY word
QUALIFY rank() OVER (ORDER BY n DESC) <= 200
