SELECT source_name, category,
    coalesce(sum(average) OVER (bar ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS segment_start,
    sum(average) OVER bar AS segment_end
FROM source_means
UNPIVOT (average FOR category IN (average_share_count, average_reaction_count, average_comment_count))
WINDOW bar AS (PARTITION BY source_name ORDER BY category DESC)
