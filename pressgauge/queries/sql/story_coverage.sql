WITH stories AS (
    SELECT ngram FROM engaged_pairs GROUP BY ngram QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 50
),
covering AS (
    SELECT ngram, source_name, top_article, published_at, total_engagements AS total, diff
    FROM (SELECT DISTINCT news_id, ngram FROM title_pairs JOIN stories USING (ngram))
    JOIN labelled USING (news_id)
    LEFT JOIN scores USING (news_id)
)
SELECT ngram, source_name, count(*) AS n_articles, count(*) FILTER (top_article = 'Yes') AS n_top,
    min(published_at) AS first_at,
    date_diff('microsecond', min(first_at) OVER (PARTITION BY ngram), first_at) / 3600e6 AS hours_behind,
    avg(total) AS mean_total, avg(diff) AS mean_diff,
    (SELECT avg(total) FROM covering WHERE ngram = own.ngram AND source_name <> own.source_name) AS others_mean_total,
    (SELECT avg(diff) FROM covering WHERE ngram = own.ngram AND source_name <> own.source_name) AS others_mean_diff
FROM covering own
GROUP BY ngram, source_name
