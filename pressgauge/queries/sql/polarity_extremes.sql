SELECT extreme, diff, news_id, source_name, url
FROM (SELECT 'max' AS extreme, max(diff) AS diff FROM scores UNION ALL SELECT 'min', min(diff) FROM scores)
JOIN scores USING (diff)
JOIN labelled USING (news_id)
