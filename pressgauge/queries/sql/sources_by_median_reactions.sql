SELECT source_name, quantile_cont(engagement_reaction_count, 0.5) AS median,
    row_number() OVER (ORDER BY median NULLS LAST, source_name) AS level_order
FROM clean
GROUP BY source_name
