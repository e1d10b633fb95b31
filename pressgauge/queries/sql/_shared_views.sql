-- The stages of preparation that the statements in this folder read.
WITH
valid AS (
    SELECT * FROM news_articles WHERE source_name <> '460.0'
),
clean AS (
    SELECT * REPLACE (CASE top_article WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS top_article),
        engagement_comment_count + engagement_comment_plugin_count AS comment_count
    FROM valid
    WHERE coalesce(engagement_reaction_count, engagement_comment_count,
        engagement_share_count, engagement_comment_plugin_count) IS NOT NULL
),
labelled AS (
    SELECT news_id, source_id, source_name, author, title, description, url, url_to_image, published_at,
        content, top_article,
        engagement_reaction_count + engagement_share_count + comment_count AS total_engagements,
        CASE WHEN total_engagements > 0 THEN 'Yes' WHEN total_engagements <= 0 THEN 'No' END AS interested
    FROM clean
),
counted AS (
    SELECT *, total_engagements AS total FROM labelled WHERE total_engagements IS NOT NULL
),
metrics AS (
    SELECT news_id, source_name, top_article, title, url,
        unnest(['engagement_reaction_count', 'engagement_share_count', 'comment_count']) AS category,
        unnest([engagement_reaction_count, engagement_share_count, comment_count]) AS value,
        unnest([1, 2, 3]) AS metric_order
    FROM clean
),
log_metrics AS (
    SELECT *, CASE WHEN value > 0 THEN log10(value) END AS log10_value FROM metrics
),
log_boxes AS (
    SELECT *,
        quantile_cont(log10_value, 0.25) OVER box AS q1,
        quantile_cont(log10_value, 0.75) OVER box AS q3,
        CASE WHEN log10_value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
            WHEN log10_value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM log_metrics
    WINDOW box AS (PARTITION BY category, top_article)
),
metric_pairs AS (
    SELECT news_id, a.source_name, a.top_article, a.category AS x, b.category AS y,
        CASE WHEN b.value IS NOT NULL THEN a.value END AS x_value,
        CASE WHEN a.value IS NOT NULL THEN b.value END AS y_value
    FROM metrics a JOIN metrics b USING (news_id)
    WHERE a.metric_order < b.metric_order
),
source_means AS (
    SELECT source_name, count(*) AS n,
        CASE WHEN count(engagement_reaction_count) = n THEN avg(engagement_reaction_count) END
            AS average_reaction_count,
        CASE WHEN count(comment_count) = n THEN avg(comment_count) END AS average_comment_count,
        CASE WHEN count(engagement_share_count) = n THEN avg(engagement_share_count) END AS average_share_count
    FROM clean
    GROUP BY source_name
),
cohort_means AS (
    SELECT top_article, avg(coalesce(engagement_reaction_count, 0)) AS average_reaction_count,
        avg(coalesce(comment_count, 0)) AS average_comment_count,
        avg(coalesce(engagement_share_count, 0)) AS average_share_count
    FROM clean
    GROUP BY top_article
),
best_counts AS (
    SELECT source_name, top_article, category, CASE WHEN count(value) = count(*) THEN max(value) END AS max_count
    FROM metrics
    GROUP BY ALL
),
total_boxes AS (
    SELECT news_id, source_name, total_engagements AS total,
        quantile_cont(total, 0.25) OVER box AS q1,
        quantile_cont(total, 0.75) OVER box AS q3,
        CASE WHEN total < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN total > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM labelled
    WINDOW box AS (PARTITION BY source_name)
),
latest_states AS (
    SELECT * FROM (SELECT * FROM news_articles UNION ALL BY NAME SELECT * FROM article_refreshes)
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY collected_at DESC NULLS LAST) = 1
),
stop_set AS (
    SELECT DISTINCT lower(word) AS word FROM stop_words WHERE word IS NOT NULL
),
emotion_set AS (
    SELECT DISTINCT lower(word) AS word, lower(sentiment) AS sentiment
    FROM emotion_lexicon
    WHERE word IS NOT NULL AND sentiment IS NOT NULL
),
polarity_set AS (
    SELECT DISTINCT lower(word) AS word, lower(sentiment) AS sentiment
    FROM polarity_lexicon
    WHERE word IS NOT NULL AND lower(sentiment) IN ('positive', 'negative')
),
split_texts AS (
    SELECT *, regexp_extract_all(
        lower(COLUMNS('^(source_name|title|description|content)$')),
        '(?:\p{L}\p{M}*(?:[''’.]\p{L}\p{M}*)*|\p{N}(?:[''’.,]\p{N})*|_)+'
    ) AS '\1_as_words'
    FROM labelled
),
content_words AS (
    SELECT news_id, source_name, top_article, interested, published_at,
        CAST(generate_subscripts(content_as_words, 1) - 1 AS INTEGER) AS pos, unnest(content_as_words) AS word
    FROM split_texts
),
content_terms AS (
    SELECT * FROM content_words ANTI JOIN stop_set USING (word)
),
title_terms AS (
    SELECT * FROM (
        SELECT news_id, source_name, interested, total_engagements,
            generate_subscripts(title_as_words, 1) AS place, unnest(title_as_words) AS word
        FROM split_texts
    ) ANTI JOIN stop_set USING (word)
),
title_pairs AS (
    SELECT news_id, source_name, interested, published_at, pos, ngram
    FROM labelled LEFT JOIN (
        SELECT news_id, CAST(row_number() OVER title - 1 AS INTEGER) AS pos,
            word || ' ' || lead(word) OVER title AS ngram
        FROM title_terms
        WINDOW title AS (PARTITION BY news_id ORDER BY place)
        QUALIFY ngram IS NOT NULL
    ) USING (news_id)
    WHERE title IS NOT NULL
),
engaged_pairs AS (
    SELECT * FROM title_pairs
    WHERE interested = 'Yes' AND coalesce(ngram, '') NOT IN ('varnholt ledger', 'brellin quay', 'quay gazette')
),
emotion_tags AS (
    SELECT * FROM content_terms JOIN emotion_set USING (word)
),
polarity_tags AS (
    SELECT * FROM content_terms JOIN polarity_set USING (word)
),
scores AS (
    SELECT news_id,
        count(*) FILTER (sentiment = 'negative') AS negative,
        count(*) FILTER (sentiment = 'positive') AS positive,
        positive - negative AS diff
    FROM polarity_tags
    GROUP BY news_id
),
score_boxes AS (
    SELECT news_id, source_name, url, diff,
        quantile_cont(diff, 0.25) OVER box AS q1,
        quantile_cont(diff, 0.75) OVER box AS q3,
        CASE WHEN diff < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN diff > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM scores JOIN labelled USING (news_id)
    WINDOW box AS (PARTITION BY source_name)
)
