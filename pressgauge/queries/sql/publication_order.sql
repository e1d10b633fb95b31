SELECT news_id, published_at, row_number() OVER (ORDER BY published_at NULLS LAST, news_id) AS position FROM clean
