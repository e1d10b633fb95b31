SELECT news_id, pos, ngram FROM title_pairs
