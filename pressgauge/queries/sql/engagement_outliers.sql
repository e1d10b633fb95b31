SELECT news_id, category, top_article, value, log10_value, side FROM log_boxes WHERE side IS NOT NULL
