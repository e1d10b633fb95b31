SELECT *
FROM best_counts
PIVOT (max(max_count) FOR category IN ('engagement_reaction_count', 'engagement_share_count', 'comment_count'))
