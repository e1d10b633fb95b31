SELECT *, word IN (SELECT word FROM stop_set) AS is_stop_word
FROM (
    SELECT 'emotion' AS list_name, * FROM emotion_set
    UNION ALL SELECT 'polarity', * FROM polarity_set
    UNION ALL SELECT 'stop', word, NULL FROM stop_set
)
