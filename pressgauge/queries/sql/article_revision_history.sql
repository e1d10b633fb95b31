WITH readings AS (
    SELECT DISTINCT news_id, collected_at, source_name, title, content, top_article,
        engagement_reaction_count::HUGEINT + engagement_comment_count + engagement_share_count
            + engagement_comment_plugin_count AS total
    FROM article_refreshes
),
compared AS (
    SELECT *, lag((source_name, title, content, top_article)) OVER (PARTITION BY news_id ORDER BY collected_at)
        IS DISTINCT FROM (source_name, title, content, top_article) AS changed
    FROM readings
),
versions AS (
    SELECT news_id, version, source_name, title, content, top_article, count(*) AS n_readings,
        min(collected_at) AS valid_from, list(total ORDER BY collected_at) AS totals
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY news_id ORDER BY collected_at)::INT AS version FROM compared)
    GROUP BY ALL
)
SELECT * EXCLUDE (totals), lead(valid_from) OVER article AS valid_to,
    try_cast(if(valid_to IS NULL, totals[-1], lead(totals[1]) OVER article) - totals[1] AS BIGINT) AS gain
FROM versions
WINDOW article AS (PARTITION BY news_id ORDER BY version)
