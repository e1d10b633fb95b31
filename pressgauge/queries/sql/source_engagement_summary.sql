SELECT source_name, count(total) AS n, count(*) - count(total) AS n_null, min(total) AS min,
    quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median, avg(total) AS mean,
    quantile_cont(total, 0.75) AS q3, max(total) AS max
FROM (SELECT source_name, total_engagements AS total FROM labelled)
GROUP BY source_name
