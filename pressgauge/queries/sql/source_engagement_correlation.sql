SELECT source_name, x, y, count(x_value) AS n,
    CASE WHEN min(x_value) < max(x_value) AND min(y_value) < max(y_value) THEN corr(x_value, y_value) END AS r,
    sum(y_value) / nullif(sum(x_value), 0) AS y_per_x
FROM metric_pairs
GROUP BY source_name, x, y
