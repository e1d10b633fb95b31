SELECT category, top_article, count(log10_value) AS n, count(*) - count(log10_value) AS n_dropped,
    least(min(log10_value) FILTER (side IS NULL), q1) AS whisker_low,
    q1, quantile_cont(log10_value, 0.5) AS median, q3,
    greatest(max(log10_value) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS n_outliers
FROM log_boxes
GROUP BY category, top_article, q1, q3
