SELECT news_id, engagement_share_count - engagement_reaction_count AS share_surplus,
    engagement_share_count / nullif(engagement_reaction_count, 0) AS shares_per_reaction
FROM clean
