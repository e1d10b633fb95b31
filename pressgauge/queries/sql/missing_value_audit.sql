SELECT column_name, n_null, (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS n_all_counters_null
FROM (SELECT count(*) - count(COLUMNS(*)) FROM valid) UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
