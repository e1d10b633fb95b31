SELECT news_id, source_name, top_article, interested, coalesce(content, description) AS text,
    CASE WHEN content IS NULL THEN 'description' ELSE 'content' END AS text_origin
FROM labelled
WHERE text IS NOT NULL
