SELECT source_name, category, n_matched, coalesce(n, 0) AS n_tags, n_tags / n_matched AS mean_score
FROM (
    SELECT source_name, count(DISTINCT news_id) AS n_matched,
        unnest((SELECT list(DISTINCT sentiment) FROM emotion_tags)) AS category
    FROM emotion_tags
    GROUP BY source_name
) LEFT JOIN (
    SELECT source_name, sentiment AS category, count(*) AS n FROM emotion_tags GROUP BY ALL
) USING (source_name, category)
