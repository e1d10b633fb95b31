SELECT top_article, category,
    coalesce(sum(average) OVER (bar ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment_start,
    sum(average) OVER bar AS segment_end
FROM cohort_means UNPIVOT (average FOR category IN (COLUMNS('^average_')))
WINDOW bar AS (PARTITION BY top_article ORDER BY category DESC)
