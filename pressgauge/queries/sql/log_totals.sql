SELECT news_id, log10(total) AS log10_total FROM counted WHERE total > 0
