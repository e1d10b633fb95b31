SELECT news_id, top_article, CASE top_article WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS label FROM valid
