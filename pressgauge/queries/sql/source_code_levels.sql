SELECT source_id, row_number() OVER (ORDER BY source_id) AS level_index
FROM clean
WHERE source_id IS NOT NULL
GROUP BY source_id
