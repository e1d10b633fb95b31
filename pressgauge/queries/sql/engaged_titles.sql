SELECT news_id, title FROM labelled WHERE interested = 'Yes' AND title IS NOT NULL
