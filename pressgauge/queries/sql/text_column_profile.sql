WITH texts AS (SELECT author, title, description, content FROM valid)
SELECT column_name, 'n_blank' AS reducer, value
FROM (SELECT count(CASE WHEN trim(COLUMNS(*), ' ') = '' THEN 1 END) FROM texts)
UNPIVOT (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT column_name, 'max_bytes', value
FROM (SELECT max(strlen(COLUMNS(*))) FROM texts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
