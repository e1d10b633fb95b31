SELECT row_number() OVER (ORDER BY news_id) AS row_id,
    news_id, source_name, author, title, description, content, top_article, total_engagements
FROM labelled
