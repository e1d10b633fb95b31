WITH layout(chart, row_order, series, axis_limit) AS (
    VALUES ('top_article', 1, 'max', 2.5), ('top_article', 2, 'min', 0),
        ('top_article', 3, 'Yes', NULL), ('top_article', 4, 'No', NULL),
        ('interested', 1, 'max', 2.5), ('interested', 2, 'min', 0),
        ('interested', 3, 'No', NULL), ('interested', 4, 'Yes', NULL)
),
cohorts AS (
    SELECT chart, series, count(DISTINCT news_id) AS matched, histogram(sentiment) AS tags
    FROM emotion_tags UNPIVOT (series FOR chart IN (top_article, interested))
    GROUP BY chart, series
)
SELECT chart, row_order, series,
    coalesce(axis_limit, coalesce(tags['anger'], 0) / matched) AS anger,
    coalesce(axis_limit, coalesce(tags['anticipation'], 0) / matched) AS anticipation,
    coalesce(axis_limit, coalesce(tags['disgust'], 0) / matched) AS disgust,
    coalesce(axis_limit, coalesce(tags['fear'], 0) / matched) AS fear,
    coalesce(axis_limit, coalesce(tags['joy'], 0) / matched) AS joy,
    coalesce(axis_limit, coalesce(tags['negative'], 0) / matched) AS negative,
    coalesce(axis_limit, coalesce(tags['positive'], 0) / matched) AS positive,
    coalesce(axis_limit, coalesce(tags['sadness'], 0) / matched) AS sadness,
    coalesce(axis_limit, coalesce(tags['surprise'], 0) / matched) AS surprise,
    coalesce(axis_limit, coalesce(tags['trust'], 0) / matched) AS trust
FROM layout LEFT JOIN cohorts USING (chart, series)
