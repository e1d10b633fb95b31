SELECT source_name, category, average, total_average, level_order
FROM (
    SELECT *, average_reaction_count + average_comment_count + average_share_count AS total_average,
        row_number() OVER (ORDER BY round(total_average, 6) NULLS LAST, source_name) AS level_order
    FROM source_means
) UNPIVOT INCLUDE NULLS (
    average FOR category IN (average_reaction_count, average_comment_count, average_share_count)
)
