SELECT DISTINCT source_name, day,
    count(*) OVER that_day AS n, avg(total) OVER that_day AS mean_total,
    count(*) OVER that_week AS n_7d, avg(total) OVER that_week AS mean_total_7d
FROM (SELECT *, CAST(published_at AS DATE) AS day FROM counted WHERE published_at IS NOT NULL)
WINDOW that_day AS (PARTITION BY source_name, day),
    that_week AS (PARTITION BY source_name ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
