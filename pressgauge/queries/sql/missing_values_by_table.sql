SELECT 'news_articles' AS table_name, *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM valid) UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'article_refreshes', *
FROM (SELECT count(*) - count(COLUMNS(*)) FROM article_refreshes WHERE source_name <> '460.0')
UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
