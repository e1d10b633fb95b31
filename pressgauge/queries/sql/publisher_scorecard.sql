SELECT source_name, count(*) AS n_articles,
    count(*) FILTER (top_article = 'Yes') AS n_top, count(*) FILTER (total > 0) AS n_interested,
    quantile_cont(total, 0.5) AS median_total,
    sum(total) / nullif(sum(sum(total)) OVER (), 0) AS engagement_share,
    count(diff) AS n_scored, avg(diff) AS mean_diff
FROM counted LEFT JOIN scores USING (news_id)
GROUP BY source_name
