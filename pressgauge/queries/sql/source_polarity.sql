SELECT source_name, count(*) AS n,
    least(min(diff) FILTER (side IS NULL), q1) AS whisker_low,
    q1, quantile_cont(diff, 0.5) AS median, q3,
    greatest(max(diff) FILTER (side IS NULL), q3) AS whisker_high,
    count(side) AS n_outliers
FROM score_boxes
GROUP BY source_name, q1, q3
