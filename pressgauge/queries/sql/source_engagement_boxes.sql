SELECT source_name, count(total) AS n, count(*) - count(total) AS n_dropped,
    least(min(total) FILTER (side IS NULL), q1) AS whisker_low,
    q1, quantile_cont(total, 0.5) AS median, q3,
    greatest(max(total) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS n_outliers
FROM total_boxes
GROUP BY source_name, q1, q3
