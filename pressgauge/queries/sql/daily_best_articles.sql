SELECT CAST(published_at AS DATE) AS day, news_id, total_engagements,
    CAST(rank() OVER (PARTITION BY day ORDER BY total DESC) AS INTEGER) AS rank
FROM counted
WHERE total > 0 AND published_at IS NOT NULL
QUALIFY rank <= 3
