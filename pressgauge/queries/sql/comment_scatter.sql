SELECT news_id, 'engagement_comment_count' AS x, 'engagement_comment_plugin_count' AS y,
    log10(engagement_comment_count) AS log_x, log10(engagement_comment_plugin_count) AS log_y
FROM clean
WHERE engagement_comment_count > 0 AND engagement_comment_plugin_count > 0
