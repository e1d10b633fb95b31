SELECT source_name, count(*) AS n,
    row_number() OVER (ORDER BY count(*) DESC, source_name NULLS LAST) AS sort_position
FROM news_articles
GROUP BY source_name
