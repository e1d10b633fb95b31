SELECT source_name, count(*) AS n,
    CASE WHEN count(engagement_reaction_count) = n THEN avg(engagement_reaction_count) END
        AS average_reaction_count,
    CASE WHEN count(comment_count) = n THEN avg(comment_count) END AS average_comment_count,
    CASE WHEN count(engagement_share_count) = n THEN avg(engagement_share_count) END AS average_share_count
FROM (SELECT *, engagement_comment_count + engagement_comment_plugin_count AS comment_count FROM latest_states)
WHERE source_name <> '460.0' AND coalesce(engagement_reaction_count, engagement_comment_count,
    engagement_share_count, engagement_comment_plugin_count) IS NOT NULL
GROUP BY source_name
