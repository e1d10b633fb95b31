SELECT news_id, source_name, total_engagements FROM labelled ORDER BY total_engagements DESC NULLS LAST, news_id
