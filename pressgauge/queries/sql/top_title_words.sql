SELECT word, count(*) AS n, 180 * n / max(n) OVER () AS weight
FROM title_terms
WHERE interested = 'Yes' AND NOT regexp_full_match(word, '[0-9]+')
GROUP BY word
QUALIFY rank() OVER (ORDER BY n DESC) <= 200
