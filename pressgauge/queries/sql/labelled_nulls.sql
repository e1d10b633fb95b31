SELECT *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM labelled) UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
