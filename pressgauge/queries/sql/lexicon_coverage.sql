WITH articles AS (
    SELECT source_name, unnest(['emotion', 'polarity']) AS lexicon,
        count(*) AS n_articles, count(content) AS n_with_content
    FROM clean
    GROUP BY source_name
),
words AS (
    SELECT source_name, count(*) AS n FROM content_terms GROUP BY source_name
),
matches AS (
    SELECT source_name, lexicon, count(*) AS listed, count(DISTINCT news_id) AS matched
    FROM (
        SELECT 'emotion' AS lexicon, * FROM content_terms SEMI JOIN emotion_set USING (word)
        UNION ALL
        SELECT 'polarity', * FROM content_terms SEMI JOIN polarity_set USING (word)
    )
    GROUP BY source_name, lexicon
)
SELECT source_name, lexicon, n_articles, n_with_content, coalesce(n, 0) AS n_words,
    coalesce(listed, 0) AS n_listed_words, coalesce(matched, 0) AS n_matched_articles
FROM articles LEFT JOIN words USING (source_name) LEFT JOIN matches USING (source_name, lexicon)
