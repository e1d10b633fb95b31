SELECT source_name, top_article, interested, count(*) AS n FROM labelled GROUP BY ALL
