SELECT source_name, CASE WHEN content IS NULL THEN 'description' ELSE 'content' END AS text_origin, count(*) AS n
FROM labelled
WHERE coalesce(content, description) IS NOT NULL
GROUP BY ALL
