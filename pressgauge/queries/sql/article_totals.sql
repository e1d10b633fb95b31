SELECT news_id, engagement_reaction_count, engagement_share_count, comment_count, total_engagements
FROM clean JOIN labelled USING (news_id)
