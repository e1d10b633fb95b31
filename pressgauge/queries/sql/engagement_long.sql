SELECT news_id, top_article, category, value, log10_value FROM log_metrics
