SELECT news_id, source_name, title, url, total_engagements FROM counted QUALIFY rank() OVER (ORDER BY total DESC) <= 50
