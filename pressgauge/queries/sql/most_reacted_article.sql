SELECT news_id, description, url
FROM clean
WHERE source_name = 'Orvane News Network'
    AND engagement_reaction_count = (SELECT max(engagement_reaction_count) FROM clean)
