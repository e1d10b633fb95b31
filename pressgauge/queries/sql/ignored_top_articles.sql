SELECT news_id, source_name, title, url
FROM valid
WHERE top_article = 1 AND engagement_reaction_count = 0 AND engagement_comment_count = 0
    AND engagement_share_count = 0 AND engagement_comment_plugin_count = 0
