SELECT news_id, source_name, title, url FROM valid ANTI JOIN clean USING (news_id)
