SELECT news_id, source_name, title, url, engagement_share_count
FROM clean
WHERE engagement_share_count = (SELECT max(engagement_share_count) FROM clean)
