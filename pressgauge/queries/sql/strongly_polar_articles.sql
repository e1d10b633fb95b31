SELECT news_id, diff, source_name, url FROM scores JOIN labelled USING (news_id) WHERE abs(diff) >= 8
