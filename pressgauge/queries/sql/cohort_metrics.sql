SELECT top_article, engagement_reaction_count, engagement_share_count, comment_count FROM clean
