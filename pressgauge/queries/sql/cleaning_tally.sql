SELECT count(*) AS n_raw, n_raw - (SELECT count(*) FROM valid) AS n_bad_source,
    (SELECT count(*) FROM valid) - (SELECT count(*) FROM clean) AS n_no_counters,
    (SELECT count(*) FROM clean) AS n_clean
FROM news_articles
