SELECT * EXCLUDE (category)
FROM best_counts PIVOT (max(max_count) FOR top_article IN ('Yes', 'No'))
WHERE category = 'engagement_reaction_count'
