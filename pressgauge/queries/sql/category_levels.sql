SELECT column_name, level, count(*) AS n,
    row_number() OVER (PARTITION BY column_name ORDER BY level) AS level_index,
    quantile_cont(total_engagements, 0.5) AS median_total,
    row_number() OVER (PARTITION BY column_name ORDER BY median_total NULLS LAST, level) AS level_order
FROM labelled UNPIVOT (level FOR column_name IN (source_name, author))
GROUP BY column_name, level
