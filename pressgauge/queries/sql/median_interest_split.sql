SELECT top_article, CASE WHEN total > threshold THEN 'Yes' ELSE 'No' END AS interested, threshold, count(*) AS n
FROM (SELECT top_article, total, quantile_cont(total, 0.5) OVER () AS threshold FROM counted)
GROUP BY ALL
