SELECT news_id, count(*) AS n_readings, min(collected_at) AS first_at, max(collected_at) AS last_at,
    arg_max(total, collected_at) AS latest_total, latest_total - arg_min(total, collected_at) AS gain
FROM (
    SELECT DISTINCT news_id, collected_at, engagement_reaction_count + engagement_comment_count
        + engagement_share_count + engagement_comment_plugin_count AS total
    FROM article_refreshes
    WHERE source_name <> '460.0' AND total IS NOT NULL
)
GROUP BY news_id
