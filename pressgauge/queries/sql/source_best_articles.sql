SELECT news_id, source_name, title, url, top_article, total,
    CAST(rank() OVER (PARTITION BY source_name ORDER BY total DESC) AS INTEGER) AS article_rank,
    total / nullif(sum(total) OVER (PARTITION BY source_name), 0) AS share_of_source
FROM counted
QUALIFY total > 0 AND article_rank <= 20
