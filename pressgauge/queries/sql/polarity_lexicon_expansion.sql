WITH uses AS (
    SELECT word, count(*) AS n_articles, count(*) FILTER (diff > 0) AS n_positive,
        count(*) FILTER (diff < 0) AS n_negative, count(*) FILTER (diff IS NULL) AS n_unscored,
        (SELECT nullif(count(*), 0) FROM scores WHERE diff > 0) AS p,
        (SELECT nullif(count(*), 0) FROM scores WHERE diff < 0) AS n
    FROM (SELECT DISTINCT news_id, word FROM content_terms)
    ANTI JOIN (SELECT lower(word) AS word FROM polarity_lexicon WHERE sentiment IS NOT NULL) USING (word)
    LEFT JOIN scores USING (news_id)
    WHERE regexp_matches(word, '[^0-9]')
    GROUP BY word
)
SELECT * EXCLUDE (p, n, q), (n_positive / p - n_negative / n) / nullif(sqrt(q * (1 - q) * (1 / p + 1 / n)), 0) AS z,
    CASE WHEN z > 2.5758 THEN 'positive' WHEN z < -2.5758 THEN 'negative' END AS sentiment
FROM (SELECT *, (n_positive + n_negative) / (p + n) AS q FROM uses)
