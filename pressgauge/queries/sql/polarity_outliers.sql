SELECT news_id, source_name, url, diff, side FROM score_boxes WHERE side IS NOT NULL
