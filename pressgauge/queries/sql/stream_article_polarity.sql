SELECT news_id, source_name, published_at, positive, negative, diff FROM scores JOIN labelled USING (news_id)
