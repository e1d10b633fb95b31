SELECT news_id, top_article, x, y, log10(x_value) AS log_x, log10(y_value) AS log_y
FROM metric_pairs
WHERE x_value > 0 AND y_value > 0
