SELECT word, count(*) AS n_articles, count(*) FILTER (total > 0) AS n_interested,
    avg(total) AS mean_total, quantile_cont(total, 0.5) AS median_total,
    n_interested / n_articles
        / (SELECT nullif(avg(CAST(total > 0 AS INTEGER)), 0) FROM counted WHERE title IS NOT NULL) AS lift
FROM (SELECT DISTINCT news_id, word, total_engagements AS total FROM title_terms)
WHERE total IS NOT NULL AND NOT regexp_full_match(word, '[0-9]+')
GROUP BY word
