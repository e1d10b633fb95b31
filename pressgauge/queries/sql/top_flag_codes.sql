SELECT top_article, count(*) AS n FROM valid WHERE top_article IS NOT NULL GROUP BY top_article
