SELECT news_id, total_engagements,
    CASE WHEN total_engagements > 100 THEN 'Yes' WHEN total_engagements <= 100 THEN 'No' END AS popular
FROM labelled
