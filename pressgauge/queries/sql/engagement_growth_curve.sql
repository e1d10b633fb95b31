WITH readings AS (
    SELECT *, CAST(ceil(epoch_us(collected_at - published_at) / 86400e6) AS INTEGER) AS age,
        engagement_reaction_count::HUGEINT + engagement_comment_count + engagement_share_count
            + engagement_comment_plugin_count AS total
    FROM article_refreshes
    WHERE source_name <> '460.0' AND collected_at >= published_at AND total IS NOT NULL
),
states AS (
    SELECT age_days, arg_min(source_name, collected_at) AS source_name,
        CASE arg_min_null(top_article, collected_at) WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS top_article,
        arg_max(total, collected_at) FILTER (age <= age_days) AS so_far, arg_max(total, collected_at) AS final
    FROM readings, (SELECT DISTINCT age AS age_days FROM readings)
    GROUP BY news_id, age_days
    HAVING min(age) <= age_days AND max(age) > age_days
)
SELECT source_name, top_article, age_days, count(*) AS n, avg(so_far) AS mean_total,
    sum(so_far) / nullif(sum(final), 0) AS share_of_final
FROM states
GROUP BY ALL
