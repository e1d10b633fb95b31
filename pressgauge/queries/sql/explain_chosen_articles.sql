SELECT chosen.news_id,
    CASE WHEN article.news_id IS NULL THEN 'unknown'
        WHEN article.news_id NOT IN (SELECT news_id FROM clean) THEN 'dropped'
        WHEN content IS NULL THEN 'no_content'
        WHEN diff IS NULL THEN 'no_polar_words'
        ELSE 'scored' END AS status,
    article.source_name, url, diff, pos, word, sentiment
FROM (SELECT news_id FROM article_refreshes UNION SELECT 1890) chosen
LEFT JOIN news_articles article ON article.news_id = chosen.news_id
LEFT JOIN scores ON scores.news_id = chosen.news_id
LEFT JOIN polarity_tags ON polarity_tags.news_id = chosen.news_id
