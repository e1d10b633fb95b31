SELECT CASE sign(diff) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' WHEN 0 THEN 'balanced' ELSE 'unscored' END
        AS tone,
    count(*) AS n, count(*) FILTER (total > 0) AS n_interested, count(*) FILTER (top_article = 'Yes') AS n_top,
    avg(total) AS mean_total, quantile_cont(total, 0.5) AS median_total
FROM counted LEFT JOIN scores USING (news_id)
GROUP BY tone
