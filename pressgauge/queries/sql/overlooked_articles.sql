SELECT news_id, category AS metric, source_name, title, url, value,
    max(value) FILTER (top_article = 'Yes') OVER (PARTITION BY source_name, category) AS best_top
FROM metrics
QUALIFY top_article = 'No' AND value > best_top
