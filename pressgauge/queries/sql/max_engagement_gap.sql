SELECT source_name, ['Reaction', 'Share', 'Comment'][metric_order] AS category,
    CASE WHEN count(*) FILTER (top_article = 'Yes' AND value IS NULL) = 0
        THEN max(value) FILTER (top_article = 'Yes') END AS max_yes,
    CASE WHEN count(*) FILTER (top_article = 'No' AND value IS NULL) = 0
        THEN max(value) FILTER (top_article = 'No') END AS max_no,
    max_yes - max_no AS difference
FROM metrics
WHERE source_name <> 'Zelvikar Sport'
GROUP BY source_name, metric_order
