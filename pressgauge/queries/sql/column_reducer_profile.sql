SELECT column_name, 'n_null' AS reducer, value
FROM (SELECT count(*) - count(COLUMNS(*)) FROM labelled) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT column_name, 'n_distinct', value
FROM (SELECT count(DISTINCT COLUMNS(*)) FROM labelled) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
