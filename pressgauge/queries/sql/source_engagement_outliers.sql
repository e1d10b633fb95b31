SELECT news_id, source_name, total AS total_engagements, side FROM total_boxes WHERE side IS NOT NULL
