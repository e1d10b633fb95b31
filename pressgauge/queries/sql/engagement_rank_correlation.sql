SELECT x, y, count(*) AS n,
    CASE WHEN min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank) THEN corr(x_rank, y_rank) END AS rho
FROM (
    SELECT x, y,
        rank() OVER (PARTITION BY x, y ORDER BY x_value) + (count(*) OVER (PARTITION BY x, y, x_value) - 1) / 2
            AS x_rank,
        rank() OVER (PARTITION BY x, y ORDER BY y_value) + (count(*) OVER (PARTITION BY x, y, y_value) - 1) / 2
            AS y_rank
    FROM metric_pairs SEMI JOIN counted USING (news_id)
)
GROUP BY x, y
