SELECT source_name, top_article,
    CASE WHEN count(total_engagements) = count(*) THEN avg(total_engagements) END AS mean_total
FROM labelled
GROUP BY source_name, top_article
