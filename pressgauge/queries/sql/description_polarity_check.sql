WITH description_scores AS (
    SELECT news_id, sum(CASE sentiment WHEN 'positive' THEN 1 ELSE -1 END) AS description_diff
    FROM (SELECT news_id, unnest(description_as_words) AS word FROM split_texts)
    ANTI JOIN stop_set USING (word)
    JOIN polarity_set USING (word)
    GROUP BY news_id
)
SELECT coalesce(['negative', 'balanced', 'positive'][sign(diff) + 2], 'unscored') AS content_tone,
    coalesce(['negative', 'balanced', 'positive'][sign(description_diff) + 2], 'unscored') AS description_tone,
    count(*) AS n, n / sum(n) OVER (PARTITION BY content_tone) AS share
FROM clean LEFT JOIN scores USING (news_id) LEFT JOIN description_scores USING (news_id)
WHERE content IS NOT NULL AND description IS NOT NULL
GROUP BY content_tone, description_tone
