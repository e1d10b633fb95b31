SELECT source_name, author, count(*) AS n,
    count(*) FILTER (top_article = 'Yes') AS n_top,
    count(*) FILTER (total > 0) AS n_interested,
    avg(total) AS mean_total,
    mean_total / nullif(max(source_mean), 0) AS ratio_to_source
FROM (SELECT *, avg(total) OVER (PARTITION BY source_name) AS source_mean FROM counted)
WHERE author IS NOT NULL
GROUP BY source_name, author
