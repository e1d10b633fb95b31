SELECT *, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY n, word) AS INTEGER) AS level_order
FROM (
    SELECT sentiment, word, count(*) AS n
    FROM polarity_tags
    GROUP BY sentiment, word
    QUALIFY rank() OVER (PARTITION BY sentiment ORDER BY n DESC) <= 20
)
